"""Storage layer: scratch space, Parquet layouts and the published warehouse."""
