"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``source``, ``lang``); ``queries`` applies them to a folder of tables.
"""
