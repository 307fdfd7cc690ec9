"""Operators that prepare text, web pages and embeddings as training data for language models.

Each module holds one operator with its own options and full output; ``jobs`` applies them to the
tables of a data folder. Nothing outside this package imports it.
"""
