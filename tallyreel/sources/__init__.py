"""Data I/O: declared schemas, CSV files, versioned tables and scratch storage."""
