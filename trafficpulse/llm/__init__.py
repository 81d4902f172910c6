"""Operators that prepare text, web pages and embeddings for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame.  ``jobs`` applies
them to stored tables.
"""
