"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

The operators take documents as a DataFrame with an integer `doc_id` and a `text` column. Unless
noted otherwise, null text is treated as empty, other columns are ignored regardless of name, and
empty input produces empty output. Functions named `drop_*` preserve the input columns.
"""
