"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and
others); ``queries`` applies each to the tables of a folder.
"""
