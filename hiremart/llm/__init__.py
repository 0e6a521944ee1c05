"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (or vectors) and the
query that applies it to a tenant folder's whole table.  Nothing outside this
subpackage imports it.
"""
