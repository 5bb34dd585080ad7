"""Data sources and sinks: extracts, CSV files, relational databases and the warehouse."""
