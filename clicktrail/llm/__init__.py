"""Preparing documents as training data for language models.

Each module is one operator on a table of documents; ``jobs`` applies them to
the tables of a folder. Operators name the columns they read (``doc_id`` and
``text`` unless told otherwise) and select those first, so further columns of a
table, whatever their names, never reach or disturb them.
"""
