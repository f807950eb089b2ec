"""Corpus preparation for language model training: filtering, deduplication, redaction, archiving and source mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty,
text is never truncated, and other columns are ignored or passed through regardless of their names. Empty input produces
empty output. Text offsets are zero-based code point positions with an exclusive end.
"""
