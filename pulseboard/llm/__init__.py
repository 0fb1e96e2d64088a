"""Operators that prepare text and embeddings for training language models.

Deduplication of lines, passages and near copies, packing into token windows,
detection of personal data, nearest neighbours, toxicity scoring and BPE
encoding.  Every operator takes DataFrames and explicit parameters and returns
a DataFrame; ``queries`` applies them to a folder of tables.
"""
