"""Corpus operators for language-model training data: filters, extraction, deduplication, search.

Each module holds one operator with a general interface over DataFrames, and one job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
