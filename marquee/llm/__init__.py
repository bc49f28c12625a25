"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` binds
them to the tables of one data folder. Rows without an id take no part in any
operator. Nothing outside this subpackage imports it.
"""
