"""Nearest-centroid language identification with multiple centroids per language."""
