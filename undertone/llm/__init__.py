"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and ignore
other columns unless documented otherwise. The rest of the library does not depend on this package.
"""
