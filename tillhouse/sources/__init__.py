"""Readers and writers for CSV feeds, Parquet datasets, the warehouse store, catalogs and databases."""
