"""Preparing large text collections for training language models.

Each module is one operator on a table of whole texts (or vectors or pages):
it partitions and shuffles with Spark and keeps every row.  Result columns
are added to the input's own; one that the input already has is replaced.
"""
