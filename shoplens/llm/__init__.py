"""Operators that prepare text for training language models.

Each module holds one operator: a function on DataFrames with its own
parameters, and a ``*_job(spark, folder)`` that applies it to a whole stored
table. Nothing else in ``shoplens`` imports this subpackage.
"""
