"""Parquet tables with atomic commits, on any file system that Spark can write to."""
