"""Readers for the warehouse's source systems: Parquet extracts, text files and databases."""
