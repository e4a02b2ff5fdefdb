"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and the query function
``(spark, data_dir) -> DataFrame`` that runs it over its whole table.
"""
