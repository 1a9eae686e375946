"""Operators for preparing text corpora: quality, duplicates, contamination, tokens, shards and search.

Each module is one operator over DataFrames; `jobs` applies them to a folder of tables. Texts may be
null, empty or very long, rows may repeat, and tables may be empty or carry further columns: every
operator says what it then returns.
"""
