"""Load CSV text into staging tables and transform them into the cleaned layer."""
