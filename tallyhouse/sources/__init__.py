"""Readers for Parquet datasets, uploaded text files and catalog tables."""
