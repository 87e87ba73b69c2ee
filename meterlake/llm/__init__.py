"""Operators that turn a raw text corpus into training data for language models.

They take documents with the columns ``doc_id`` (an integer) and ``text``, or pages with ``page_id``, ``url`` and
``html``. Nothing else in the library depends on this package.
"""
