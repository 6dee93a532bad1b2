"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take a DataFrame with `doc_id` and `text` columns. Each row is a separate document
regardless of its id, and null text is treated as empty. Where order matters, ids sort ascending
with nulls last. Other columns are never read, and output columns overwrite any of the same name.
"""
