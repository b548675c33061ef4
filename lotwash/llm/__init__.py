"""Operators that prepare a text corpus for language model training.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing outside
this subpackage depends on it.
"""
