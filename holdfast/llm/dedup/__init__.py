"""Near-duplicate removal using MinHash."""
