"""Text corpus preparation for language model training.

Each operator takes a DataFrame and the names of its input columns. ``jobs`` applies the operators,
with production settings, to a folder of Parquet tables.
"""
