"""Reading the landed tables and raw exports; writing Parquet and CSV tables."""
