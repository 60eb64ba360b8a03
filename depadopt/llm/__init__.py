"""Operators that clean and prepare a text corpus for training language models.

Each module holds one operator as a function from DataFrame to DataFrame and,
below it, a ``*_job(spark, tables_dir)`` that applies it to a stored table.
"""
