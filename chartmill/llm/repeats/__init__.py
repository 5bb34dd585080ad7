"""Remove repeated passages using a distributed suffix array."""
