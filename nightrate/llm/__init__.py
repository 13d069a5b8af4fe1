"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with `doc_id` and `text`, processes texts without
truncation, and treats null text as empty. Empty input returns an empty result with the usual schema. Extra input
columns are safe: an operator either drops them or passes them through, overwriting any named like its own outputs.
"""
