"""Search rounds of the neighbour join: search each query's own region, then other regions, and merge the results."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.operators.neighbors.regions import (
    Limits,
    Regions,
    partition_space,
    with_region,
)
from holdfast.operators.neighbors.routing import Router
from holdfast.operators.neighbors.task import QUERY_COLUMNS, search_regions
from holdfast.schema import LABEL, ROW_COLUMNS
from holdfast.session import materialize, releases_scratch

# Values of `recall`.
EXACT = 1.0
APPROXIMATE = 0.9

# Distance ranks of the other regions that a query searches in each round.
SEARCH_ROUNDS = (slice(0, 4), slice(4, math.inf))
# An approximate join splits even a small dataset into this many regions, so it behaves consistently at any size.
MIN_APPROXIMATE_REGIONS = 8


def _top_n_per_group(df: DataFrame, order: WindowSpec, count: int) -> DataFrame:
    """Keep the first `count` rows per group.

    Spark applies the rank limit before the shuffle, so a skewed group shuffles at most `count` rows per task.
    """
    return (
        df.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .drop("rank")
    )


def _merge_neighbor_lists(
    current: DataFrame, additional: DataFrame, k: int
) -> DataFrame:
    """Merge the `additional` neighbour lists into `current`, keeping the `k` nearest for each of its queries."""
    candidates = current.unionByName(additional).select(
        "row_id", F.explode("neighbors").alias("neighbor")
    )
    nearest = _top_n_per_group(
        candidates, Window.partitionBy("row_id").orderBy("neighbor"), k
    )
    merged = nearest.groupBy("row_id").agg(
        F.sort_array(F.collect_list("neighbor")).alias("neighbors")
    )
    joined = current.drop("neighbors").join(merged, "row_id", "left")
    return joined.withColumn("neighbors", F.coalesce("neighbors", F.array()))


@dataclass(frozen=True)
class _NeighborSearch:
    k: int
    width: int
    region_points: int
    limits: Limits

    def _in_tasks(
        self,
        queries: DataFrame,
        points: DataFrame,
        counts: np.ndarray,
        router: Router | None,
    ) -> DataFrame:
        task_queries = self.limits.task_rows(self.limits.task_queries, self.width)
        return search_regions(
            queries, points, counts, self.k, self.width, task_queries, router
        )

    @releases_scratch
    def _in_province(
        self, queries: DataFrame, provinces: Regions, province_id: int, slack: float
    ) -> DataFrame:
        local_queries, local_points = (
            df.where(F.col("region") == province_id)
            for df in (queries, provinces.points)
        )
        return materialize(
            self.among(
                local_queries, local_points, int(provinces.sizes[province_id]), slack
            )
        )

    def _in_own_regions(
        self,
        queries: DataFrame,
        regions: Regions,
        is_nested: bool,
        slack: float,
        router: Router | None = None,
    ) -> DataFrame:
        counts = queries.groupBy("region").count().toArrow()
        query_counts = np.bincount(
            counts["region"].to_numpy(), counts["count"].to_numpy(), len(regions.sizes)
        )
        if not (is_nested and query_counts.any()):
            return self._in_tasks(queries, regions.points, query_counts, router)
        per_province = (
            self._in_province(queries, regions, i, slack)
            for i in np.flatnonzero(query_counts).tolist()
        )
        results = reduce(DataFrame.union, per_province)
        return router.with_visits(results) if router else results

    def among(
        self, queries: DataFrame, points: DataFrame, point_count: int, slack: float
    ) -> DataFrame:
        """Find each query's nearest points within its search radius. `points` has at most `point_count` rows."""
        if point_count <= self.region_points:
            single_region_inputs = (
                df.withColumn("region", F.lit(0)) for df in (queries, points)
            )
            return self._in_tasks(
                *single_region_inputs, np.array([queries.count()]), None
            )
        target_size = self.region_points
        while point_count > target_size * self.limits.map_regions(self.width):
            target_size *= self.limits.map_regions(self.width)
        regions = partition_space(
            points,
            point_count,
            self.width,
            min(target_size, math.ceil(point_count / 2)),
        )
        is_nested = target_size > self.region_points and len(regions.sizes) > 1

        # Apply the error budget (`slack`) only once: within a query's own province, or else in the first round.
        router = Router(
            regions.tree, self.k, SEARCH_ROUNDS[0], 0.0 if is_nested else slack
        )
        assigned = materialize(with_region(queries, regions.tree))
        active = self._in_own_regions(assigned, regions, is_nested, slack, router)
        completed = []
        for round_no, ranks in enumerate(SEARCH_ROUNDS):
            routed = materialize(
                Router(regions.tree, self.k, ranks, 0.0).with_visits(active)
                if round_no
                else active
            )
            completed.append(routed.where(F.size("visits") == 0).drop("visits"))
            visits = routed.select(*QUERY_COLUMNS, F.explode("visits").alias("region"))
            additional = self._in_own_regions(visits, regions, is_nested, 0.0)
            active = _merge_neighbor_lists(
                routed.where(F.size("visits") > 0).drop("visits"), additional, self.k
            )
        return reduce(DataFrame.union, completed, active)


@releases_scratch
def _join(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    width: int,
    slack: float,
    limits: Limits | None,
) -> DataFrame:
    limits = limits or Limits.of(points.sparkSession)
    point_count = points.count()
    region_points = limits.task_rows(limits.region_points, max(width, 1))
    if slack:
        region_points = min(
            region_points, max(math.ceil(point_count / MIN_APPROXIMATE_REGIONS), k)
        )
    queries = queries.select(*ROW_COLUMNS, F.lit(math.inf).alias("reach"))
    points = points.select(*ROW_COLUMNS)
    candidates = _top_n_per_group(
        points,
        Window.partitionBy(F.xxhash64("features"), "features").orderBy("row_id"),
        k,
    )
    results = _NeighborSearch(k, max(width, 1), region_points, limits).among(
        queries, candidates, point_count, slack
    )
    return results.select("row_id", LABEL, "neighbors")


def nearest_neighbors(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    width: int,
    recall: float = EXACT,
    limits: Limits | None = None,
) -> DataFrame:
    """Return each query's ``row_id``, label and ``neighbors``: its `k` nearest points, or all if there are fewer.

    Neighbours are ordered by squared Euclidean distance, rounded to 6 decimals, and then by id. `width` is the vector
    length. `recall` is the minimum fraction of all returned neighbours that are no farther than their query's true
    k-th neighbour.
    """
    return _join(queries, points, k, width, (1 - recall) * k, limits)


def nearest_others(
    df: DataFrame,
    k: int,
    width: int,
    recall: float = EXACT,
    limits: Limits | None = None,
) -> DataFrame:
    """Run `nearest_neighbors` as a self-join, excluding each row itself but not other rows with equal features."""
    others = F.filter(
        "neighbors", lambda neighbor: neighbor["row_id"] != F.col("row_id")
    )
    return _join(df, df, k + 1, width, (1 - recall) * k, limits).withColumn(
        "neighbors", F.slice(others, 1, k)
    )
