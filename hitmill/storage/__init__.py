"""Storage layer: shared scratch space and Parquet tables with atomic commits."""
