"""Corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

All operators read ``doc_id`` and ``text`` from a documents table and follow three rules. Null text is treated
as an empty string. Every row is processed, including duplicate rows and rows with a null ``doc_id``. Extra
columns may have any name and are either dropped from the result or passed through unchanged.
"""
