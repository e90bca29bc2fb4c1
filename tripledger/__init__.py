"""Incremental loads of monthly taxi trip files into CSV folders, Parquet folders and database tables."""
