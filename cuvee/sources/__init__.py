"""Readers: the Parquet sample tables, delimited files and landed uploads."""
