"""Run queries against their assigned regions. Each task handles a bounded subset of one region's queries."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.arrays import (
    iter_sorted_groups,
    iter_slices,
    lengths_to_offsets,
    to_list_array,
    to_matrix,
)
from holdfast.functions.columns import constant_array
from holdfast.functions.hashing import hash_bucket
from holdfast.operators.neighbors.cell_search import CellSearch
from holdfast.operators.neighbors.routing import Router
from holdfast.schema import LABEL, ROW_COLUMNS, ROW_SCHEMA

log = logging.getLogger(__name__)

QUERY_COLUMNS = (*ROW_COLUMNS, "reach")
_NEIGHBOR = f"struct<squared_distance double, row_id string, {LABEL} int>"
LIST_SCHEMA = f"{ROW_SCHEMA}, reach double, neighbors array<{_NEIGHBOR}>"
# Use at least MIN_TASKS tasks even with few regions, as long as each gets MIN_QUERIES_PER_TASK queries.
MIN_TASKS = 8
MIN_QUERIES_PER_TASK = 250
# A task keeps all of its region's points in memory, but only this many queries at a time.
HELD_QUERIES = 20_000
_POINT, _QUERY = 0, 1


class _RegionPoints:
    """A task's points in id order, loaded batch by batch so that only one copy is kept in memory."""

    def __init__(self, batches: Iterable[pa.RecordBatch], k: int, width: int):
        vectors = bytearray()
        ids = [pa.array([], pa.string())]
        labels = [pa.array([], pa.int32())]
        for batch in batches:
            vectors += to_matrix(batch["features"], width).tobytes()
            # Copy the columns, as a reference would keep the whole batch in memory.
            ids.append(pa.concat_arrays([batch["row_id"].cast(pa.string())]))
            labels.append(pa.concat_arrays([batch[LABEL]]))
        self._ids = pa.concat_arrays(ids)
        self._labels = pa.concat_arrays(labels)
        self._width = width
        self._search = (
            CellSearch(np.frombuffer(vectors).reshape(-1, width), k)
            if vectors
            else None
        )

    def with_neighbors(self, queries: pa.Table) -> pa.Table:
        query_idx = np.empty(0, int)
        point_idx = np.empty(0, int)
        distances = np.empty(0)
        if self._search:
            query_vectors = to_matrix(queries["features"], self._width)
            query_idx, point_idx, distances = self._search.nearest(
                query_vectors, queries["reach"].to_numpy()
            )
        fields = [
            pa.array(distances),
            self._ids.take(point_idx),
            self._labels.take(point_idx),
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["squared_distance", "row_id", LABEL]
        )
        neighbors = to_list_array(
            np.bincount(query_idx, minlength=len(queries)), matches
        )
        return queries.select(QUERY_COLUMNS).append_column("neighbors", neighbors)


def _nearest_in_region(
    batches: Iterable[pa.RecordBatch], k: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield neighbour lists from a stream of one region's points followed by its queries."""
    region = _RegionPoints((), k, width)
    for side, side_batches in iter_sorted_groups(batches, "side"):
        if side == _POINT:
            region = _RegionPoints(side_batches, k, width)
        else:
            for queries in iter_slices(side_batches, HELD_QUERIES):
                yield from region.with_neighbors(queries).to_batches()


def search_regions(
    queries: DataFrame,
    points: DataFrame,
    counts: np.ndarray,
    k: int,
    width: int,
    task_queries: int,
    router: Router | None = None,
) -> DataFrame:
    """Find each query's `k` nearest points within its ``region`` and search radius.

    `counts` is the number of queries per region. If given, `router` adds ``visits`` in the same step, since a separate
    step would need a second Python worker per task.
    """
    log.info("Searching %d queries in %d regions.", counts.sum(), len(counts))
    min_splits = np.minimum(
        math.ceil(MIN_TASKS / max(np.count_nonzero(counts), 1)),
        counts // MIN_QUERIES_PER_TASK,
    )
    offsets = lengths_to_offsets(np.maximum(min_splits, np.ceil(counts / task_queries)))
    start, end = (
        constant_array(offsets.tolist(), "int")[F.col("region") + step]
        for step in (0, 1)
    )
    query_task_id = start + hash_bucket("row_id", "task", end - start)
    region_task_ids = F.explode(F.when(start < end, F.sequence(start, end - 1)))
    query_df = queries.select(
        *QUERY_COLUMNS, F.lit(_QUERY).alias("side"), query_task_id.alias("task")
    )
    point_df = points.select(
        *ROW_COLUMNS, F.lit(_POINT).alias("side"), region_task_ids.alias("task")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _nearest_in_region(batches, k, width)
        return router.route(results) if router else results

    tasks = query_df.unionByName(point_df, allowMissingColumns=True).repartitionById(
        max(int(offsets[-1]), 1), "task"
    )
    sorted_df = tasks.drop("task").sortWithinPartitions(
        "side", F.asc_nulls_last("row_id")
    )
    return sorted_df.mapInArrow(
        search_partition, f"{LIST_SCHEMA}, visits array<int>" if router else LIST_SCHEMA
    )
