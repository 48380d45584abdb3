"""I/O for CSV files, catalog tables, versioned job outputs and shared scratch storage."""
