"""Detect and remove benchmark passages using an FM-index of each corpus shard."""
