"""License scanning for source trees, implemented entirely with DataFrame functions."""
