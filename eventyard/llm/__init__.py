"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents. Nothing else in the
library imports this package.
"""
