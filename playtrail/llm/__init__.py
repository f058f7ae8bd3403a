"""Operators that prepare a corpus of documents for training language models.

Per-document operators are column functions, so they add no shuffle and leave other columns
unchanged. Cross-document operators take a DataFrame and read only ``doc_id`` and ``text``.
All operators treat null text as empty and process texts without truncation.
"""
