"""Multi-step jobs that modify the warehouse: full refreshes, publishing and merges."""
