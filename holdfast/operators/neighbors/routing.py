"""Route each query to the regions it still has to search, based on the neighbours found so far."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.arrays import iter_slices, to_list_array, to_matrix
from holdfast.operators.neighbors.box_tree import BoxTree
from holdfast.operators.neighbors.cell_search import widen_search_radius

# Number of consecutive queries that are routed as one batch and share an error budget.
ROUTED_ROWS = 10_000
# Number of (query, region) pairs ranked at a time, regardless of how many regions are within the search radii.
MAX_RANKED_PAIRS = 500_000


def _select_queries_to_skip(
    visit_counts: np.ndarray, unverified_counts: np.ndarray, budget: float
) -> np.ndarray:
    """Select the queries to stop early, within `budget`: those with the most visits per unverified neighbour."""
    order = np.argsort(unverified_counts / np.maximum(visit_counts, 1), kind="stable")
    return order[np.cumsum(unverified_counts[order]) < budget]


def _find_regions_in_radius(
    tree: BoxTree, queries: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (query index, region, squared distance) for the other regions in each query's radius, nearest first."""
    matches = [
        (idx, np.full(len(idx), region), distance)
        for region, idx, distance in tree.within(queries, radii)
    ]
    query_idx, region, distance = map(
        np.concatenate, zip((np.empty(0, int),) * 3, *matches)
    )
    order = np.lexsort((region, distance, query_idx))
    order = order[region[order] != tree.leaf_of(queries)[query_idx[order]]]
    return query_idx[order], region[order], distance[order]


@dataclass(frozen=True)
class Router:
    """Tightens each query's squared search radius (``reach``) and adds the regions to search next as ``visits``.

    `turns` selects regions within the radius by distance rank. The radius only shrinks, so ranks are stable across
    rounds. `slack` is the error budget: the average number of incorrect neighbours allowed per query.
    """

    tree: BoxTree
    k: int
    turns: slice
    slack: float

    def _due(self, queries: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, ...]:
        """Select the regions to search in this round.

        Returns three per-query arrays (number of other regions within the radius, squared distance to the nearest
        one, number selected), followed by the flattened ids of the selected regions.
        """
        count_by_query = partial(np.bincount, minlength=len(queries))
        query_idx, region, distance = _find_regions_in_radius(self.tree, queries, radii)
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        min_dist = np.full(len(queries), np.inf)
        min_dist[query_idx[rank == 0]] = distance[rank == 0]
        selected = (rank >= self.turns.start) & (rank < self.turns.stop)
        return (
            count_by_query(query_idx),
            min_dist,
            count_by_query(query_idx[selected]),
            region[selected].astype(np.int32),
        )

    def _route(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        count_by_query = partial(np.bincount, minlength=batch.num_rows)
        query_idx = pc.list_parent_indices(batch["neighbors"]).to_numpy()
        dist = pc.struct_field(
            batch["neighbors"].flatten(), "squared_distance"
        ).to_numpy()
        has_k = count_by_query(query_idx) == self.k
        radii = batch["reach"].to_numpy().copy()
        radii[has_k] = np.fmin(
            radii[has_k],
            widen_search_radius(dist[np.cumsum(count_by_query(query_idx))[has_k] - 1]),
        )
        queries = to_matrix(batch["features"], self.tree.width)
        chunk_count = math.ceil(
            len(queries) * len(self.tree.leaf_numbers) / MAX_RANKED_PAIRS
        )
        chunks = map(
            self._due,
            np.array_split(queries, chunk_count),
            np.array_split(radii, chunk_count),
        )
        region_counts, min_region_dist, visit_counts, regions = map(
            np.concatenate, zip(*chunks)
        )
        # A neighbour closer than every other region is a true neighbour. Never skip a query with fewer than k.
        unverified = np.where(
            has_k, count_by_query(query_idx[dist > min_region_dist[query_idx]]), np.inf
        )
        active = ~np.isin(
            np.arange(len(queries)),
            _select_queries_to_skip(
                region_counts, unverified, self.slack * len(queries)
            ),
        )
        visits = to_list_array(
            visit_counts * active, pa.array(regions[np.repeat(active, visit_counts)])
        )
        return pa.record_batch(
            dict(zip(batch.schema.names, batch.columns))
            | {"reach": radii, "visits": visits}
        )

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route Arrow batches of neighbour lists within the current task."""
        for table in iter_slices(batches, ROUTED_ROWS):
            yield from map(self._route, table.combine_chunks().to_batches())

    def with_visits(self, df: DataFrame) -> DataFrame:
        """Route a DataFrame of neighbour lists."""
        return df.mapInArrow(
            self.route, df.withColumn("visits", F.lit(None).cast("array<int>")).schema
        )
