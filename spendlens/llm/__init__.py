"""Preparation of text and vectors for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; ``jobs`` applies them to stored tables.
"""
