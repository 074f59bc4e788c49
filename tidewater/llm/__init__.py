"""Operators for preparing language-model training data.

Each module holds one operator over a documents frame (``doc_id``, ``text`` and any
other columns) or a pages frame (``page_id``, ``url``); ``jobs`` applies them to a
folder of Parquet tables. Nothing outside this package depends on it.
"""
