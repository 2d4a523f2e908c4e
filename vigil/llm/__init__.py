"""Preparing text corpora for training language models.

Each module is one operator over a documents table (``doc_id``, ``text`` and any
other columns) or a conversations table; nothing else in the library imports
this subpackage.
"""
