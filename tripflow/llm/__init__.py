"""Operators that prepare text for training language models.

Each module holds one operator: a general function on DataFrames, and a query
that takes (spark, folder of input tables) and returns one row per document,
page or vector.
"""
