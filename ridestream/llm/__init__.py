"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
landed table, ``(spark, data_dir) -> DataFrame``. Nothing else in the library
imports this subpackage.
"""
