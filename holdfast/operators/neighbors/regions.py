"""Spatial partitioning for the neighbour join."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.arrays import to_matrix
from holdfast.functions import vectors
from holdfast.functions.hashing import uniform
from holdfast.operators.neighbors.box_tree import BoxTree
from holdfast.operators.scaling import feature_statistics
from holdfast.session import materialize

SAMPLE_ROWS_PER_REGION = 32
# A region is split again if it exceeds its target size by this factor.
OVERSIZE_FACTOR = 2
SETTING_PREFIX = "spark.holdfast.neighbors."


@dataclass(frozen=True)
class Limits:
    """Size limits for a task and for the sample used to fit a tree. They never change an exact result."""

    region_points: int = 65_536
    task_queries: int = 100_000
    task_bytes: int = 64 * 2**20
    sample_bytes: int = 128 * 2**20

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session's ``spark.holdfast.neighbors.<name>`` settings, or use the defaults."""
        return cls(
            *(
                int(spark.conf.get(SETTING_PREFIX + field.name, str(field.default)))
                for field in fields(cls)
            )
        )

    def task_rows(self, max_rows: int, width: int) -> int:
        """Return the number of points or queries per task: `max_rows`, or fewer to fit within `task_bytes`."""
        return max(min(max_rows, self.task_bytes // (8 * width)), 1)

    def map_regions(self, width: int) -> int:
        """Return the maximum number of regions that can be fitted from one sample."""
        return max(self.sample_bytes // (8 * width * SAMPLE_ROWS_PER_REGION), 2)


@dataclass(frozen=True, eq=False)
class Regions:
    """Materialized points with their ``region`` (a leaf of the tree), and the point count per region."""

    tree: BoxTree
    points: DataFrame
    sizes: np.ndarray


def with_region(df: DataFrame, tree: BoxTree) -> DataFrame:
    """Set ``region`` to the tree leaf that contains each row."""

    @F.arrow_udf("int")
    def assign_region(features: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(to_matrix(features, tree.width)))

    return df.withColumn("region", assign_region("features"))


def _compute_region_stats(points: DataFrame, tree: BoxTree) -> Regions:
    """Compute each region's bounding box and size from all its points, as sample bounds could miss true neighbours."""
    points = materialize(with_region(points, tree))
    sort_keys = [("region", "ascending"), ("position", "ascending")]
    stats = feature_statistics(points, "region").toArrow().sort_by(sort_keys)
    low, high, sizes = (
        stats[name].to_numpy().reshape(-1, tree.width)
        for name in ("min", "max", "count")
    )
    tree.set_boxes(low, high)
    return Regions(tree, points, sizes[:, 0])


def partition_space(
    points: DataFrame, point_count: int, width: int, region_points: int
) -> Regions:
    """Partition the space into regions of about `region_points` points, repeatedly splitting oversized ones.

    Splits are fitted to samples of the regions being split. They affect how work is distributed, never the results.
    """
    tree = BoxTree(width)
    sizes = np.array([point_count])
    assigned = points.withColumn("region", F.lit(0))
    rate = min(SAMPLE_ROWS_PER_REGION / region_points, 1)
    to_split = np.array([True])
    while to_split.any():
        sampled = (
            uniform("row_id", f"sample {len(sizes)}")
            < vectors.constant_vector(rate * to_split)[F.col("region")]
        )
        sample = (
            assigned.where(sampled)
            .select("row_id", "features")
            .toArrow()
            .sort_by("row_id")
        )
        tree.grow(to_matrix(sample["features"], width), math.ceil(rate * region_points))
        regions = _compute_region_stats(points, tree)
        # Regions that no sample can split contain only duplicates of a few vectors.
        to_split = (regions.sizes > OVERSIZE_FACTOR * region_points) & (
            len(regions.sizes) > len(sizes)
        )
        sizes, assigned = regions.sizes, regions.points
    return regions
