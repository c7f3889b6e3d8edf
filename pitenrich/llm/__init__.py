"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on any table of documents; ``jobs``
holds the registered queries, which apply an operator to a folder of tables.
Nothing outside this package imports it.
"""
