"""Text corpus preparation for model training: filtering, deduplication, scoring and tokenization.

Operators take DataFrames and read only the columns they specify, usually `doc_id` and `text`, so
extra columns never cause name collisions. Null text is treated as empty, invalid UTF-8 bytes are
treated as U+FFFD, and an empty table produces an empty result.
"""
