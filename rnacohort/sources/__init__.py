"""Readers and writers: Parquet input tables, delimited files, wide matrices, lineage."""
