"""Shared utilities for the text operators: ragged arrays, word splitting, skew-resistant joins and table readers."""
