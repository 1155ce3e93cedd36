"""Batch jobs.

Each module defines jobs that take DataFrames, tables or a store, followed by predefined queries
with the signature ``query(spark, data_dir)`` that run those jobs on a directory of Parquet tables.
"""
