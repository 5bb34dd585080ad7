"""Read-only profiling and data quality reports for the extracts."""
