"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with `doc_id` and `text` and ignores other columns, regardless of name.
Unless its module says otherwise, a report has one row per input row, null text is treated as empty,
a null or duplicate `doc_id` is preserved, and empty input produces an empty result. A filter
returns a subset of the input rows with the same columns.
"""
