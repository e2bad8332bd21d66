"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames; ``queries`` holds
jobs of ``(spark, root)`` that apply them to the ``documents`` and
``embeddings`` tables.  Nothing else in the library imports this package.
"""
