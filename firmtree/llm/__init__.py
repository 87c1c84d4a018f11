"""Prepare a text corpus for training a language model: filter, deduplicate, scan, encode and pack.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in
the library depends on this package. See ``README.md`` in this directory for each operator.
"""
