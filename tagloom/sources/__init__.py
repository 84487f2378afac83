"""I/O for CSV files, tables, saved models and scratch storage."""
