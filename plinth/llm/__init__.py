"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``); ``queries`` applies them to the tables of a folder.
"""
