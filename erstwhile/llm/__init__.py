"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. No other part of
the library imports this package.
"""
