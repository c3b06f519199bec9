"""I/O for text records, Parquet tables, updatable tables and shared scratch space."""
