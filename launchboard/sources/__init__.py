"""Data sources: Parquet tables, recorded page files and the paginated catalog API."""
