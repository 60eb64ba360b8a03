"""End-to-end jobs: each composes operators into one plan over named tables.

Every job module offers DataFrame-level functions plus a ``*_job(spark,
tables_dir, ...)`` entry point that reads the named Parquet tables from a
folder and returns the result DataFrame.
"""
