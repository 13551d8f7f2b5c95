"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and
one query function taking ``(spark, folder of tables)`` that applies it to the
whole intended table.  Nothing outside this package imports it.
"""
