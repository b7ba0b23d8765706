"""Readers for the source tables: Parquet directories, snapshots, JDBC databases and file streams."""
