"""Storage layer: the shared directory and Parquet tables with atomic commits."""
