"""Operators that prepare text corpora for training language models.

Each operator takes a DataFrame and returns all its rows and columns with the output columns
added. An input column with the same name as an output column is overwritten; no other names are
reserved. Empty input produces an empty result.
"""
