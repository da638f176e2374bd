"""Operators that prepare text corpora for training language models.

Unless documented otherwise, operators read the doc_id and text columns and ignore all others, regardless
of name. Null text is treated as empty, and a null doc_id is a valid id. Each input row, including
duplicates, produces one output row, and empty input produces an empty result.
"""
