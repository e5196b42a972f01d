"""Preparing text for language-model training: tokens, cleaning, near-duplicates, sharding, search.

Every module holds one operator over DataFrames; ``queries`` applies them to the
tables of a folder.  Nothing outside this subpackage imports it.
"""
