"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function of DataFrames with its own
parameters, and beside it the query that applies it to the stored tables.
"""
