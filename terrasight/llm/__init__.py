"""Preparation of text corpora for language-model training.

Each module holds one operator (a function from DataFrame to DataFrame) and a
thin query `name(spark, data_dir)` that applies it to a whole table.
"""
