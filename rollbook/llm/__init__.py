"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization.

Operators take a DataFrame with `doc_id` and `text` columns (plus `lang`, `source` or `url` where
required). `queries` applies each operator to a folder of Parquet tables.
"""
