"""Operators that turn a document corpus into training data for language models.

They read ``doc_id`` (an integer) and ``text``, and ignore other columns unless documented otherwise,
so input column names cannot collide with internal ones. Empty input produces empty output.
"""
