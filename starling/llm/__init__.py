"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` or ``pages`` table plus the
query that applies it to a folder of tables.  Nothing outside this package
imports it.
"""
