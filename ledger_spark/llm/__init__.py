"""Operators that prepare a text corpus for training language models.

They take documents with the columns ``doc_id`` and ``text``, and never truncate their input.
Nothing else in the library depends on this package.
"""
