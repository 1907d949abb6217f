"""Text corpus preprocessing for language model training: scoring, cleaning, deduplication and tokenization.

Every operator reads the `doc_id` and `text` columns and ignores all others, regardless of name.
Row-level operators return one result per input row. Operators that compare documents identify
them by ID, so they first apply `documents.deduplicate_by_doc_id`.
"""
