"""I/O for Parquet tables, CSV files, versioned publishing and scratch storage."""
