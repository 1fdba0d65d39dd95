"""Storage layer: plain Parquet tables on any file system that Spark supports."""
