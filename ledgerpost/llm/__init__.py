"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a directory of tables.
"""
