"""Runnable queries and batch jobs. Each takes a Spark session and the source directory."""
