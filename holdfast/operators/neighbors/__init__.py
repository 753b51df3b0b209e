"""Exact or approximate k-nearest-neighbour join that avoids comparing all pairs.

1. Duplicate vectors are limited to the k smallest ids, as no other duplicate can be among any query's k nearest.
2. A k-d tree, fitted to a sample of bounded byte size, partitions the space into regions. A region that is too large
   for a task is split again, and one with many queries is replicated across tasks.
3. Each query searches its own region, which gives an upper bound on the distance to its k-th neighbour.
4. It searches the few nearest regions within that radius, which tightens it, and then any regions still within it.

If one sample is too small to fit all regions, the space is first partitioned into coarse regions ("provinces"), each
with its own tree, and the same steps run across provinces and within each. This keeps tree and region sizes bounded as
the data grows.

When regions separate the rows poorly, cross-region searches dominate the cost. An approximate join skips the most
expensive ones, as long as it can guarantee the requested recall over all returned neighbours.

Both inputs have the columns ``row_id`` (unique string), ``churn_binary`` and ``features``.
"""

from holdfast.operators.neighbors.join import (
    APPROXIMATE,
    EXACT,
    nearest_neighbors,
    nearest_others,
)
from holdfast.operators.neighbors.regions import Limits

__all__ = ["APPROXIMATE", "EXACT", "Limits", "nearest_neighbors", "nearest_others"]
