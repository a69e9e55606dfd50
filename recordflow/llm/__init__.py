"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames or
columns; :mod:`recordflow.llm.jobs` applies them to the document tables.
"""
