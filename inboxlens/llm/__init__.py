"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface, and a query
that applies the operator to a folder's tables. Nothing outside this package
depends on it.
"""
