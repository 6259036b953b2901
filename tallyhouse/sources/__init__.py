"""Readers and writers for Parquet tables, CSV directories, run outputs and materialized tables."""
