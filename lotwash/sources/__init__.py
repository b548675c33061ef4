"""Readers and writers for tables, input CSV files and JSON dictionaries."""
