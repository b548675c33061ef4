"""Batch jobs over a directory of listing tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new directory in the shared scratch space. Each module has a
companion ``*_sql.py`` with reference queries in DuckDB SQL, and the tests compare the two results.
"""
