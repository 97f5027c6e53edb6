"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless documented
otherwise, they ignore all other columns, regardless of name, and return one row per input row.
"""
