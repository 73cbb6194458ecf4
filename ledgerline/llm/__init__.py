"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a job of the form ``(spark, data_dir) -> DataFrame`` that applies it to a whole
table.  Nothing outside this package imports it.
"""
