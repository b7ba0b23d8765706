"""Writers for ordered CSV files with fixed names and for atomically updated Parquet tables."""
