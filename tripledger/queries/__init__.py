"""Predefined queries that run the jobs and reports against a data folder of named Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries never modify the data
folder: jobs that write use a fresh workspace. Where the result can be expressed in SQL, a query has a matching
``*_SQL`` constant with the DuckDB reference query that the tests compare it against.
"""
