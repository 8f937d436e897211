"""Readers, writers and stored tables: Parquet datasets, CSV folders, the shared work folder."""
