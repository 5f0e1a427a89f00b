"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns and always process the full text.
Null text is treated as empty. Nothing else in the library depends on this package.
"""
