"""Preparing text, pages and vectors for training language models.

Every operator takes a DataFrame and the names of its columns; ``jobs`` applies
them to whole tables. Columns an operator does not name never affect it.
"""
