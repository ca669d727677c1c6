"""Text preprocessing for language-model training: filtering, deduplication, tokenization, packing and sharding.

Operators take DataFrames. A documents table has an integer `doc_id` and a string `text`. Null text
is treated as empty, and empty input produces empty output. An operator either returns its own schema
and ignores extra input columns, or adds columns to the documents, overwriting any with the same
name. The `jobs` module runs each operator on a directory of tables.
"""
