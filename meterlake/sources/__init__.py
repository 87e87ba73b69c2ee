"""I/O for landing files, Parquet tables, table versions and shared scratch space."""
