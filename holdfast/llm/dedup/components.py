"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges are (larger, smaller) id pairs. Both steps compute each node's minimum neighbor with an aggregation and propagate
it with a salted join, so a node's neighbors are never collected in one task. Each step is written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import stack_rows
from holdfast.operators.skew import salted_join
from holdfast.session import materialize, release, releases_scratch


def _min_neighbors(links: DataFrame, key_alias: str) -> DataFrame:
    return links.groupBy(F.col("larger").alias(key_alias)).agg(
        F.min("smaller").alias("least")
    )


def large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = salted_join(
        links, _min_neighbors(links, "smaller"), ["smaller"], "larger", "left"
    )
    return joined.select("larger", F.coalesce("least", "smaller").alias("smaller"))


def small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to their minimum."""
    joined = salted_join(links, _min_neighbors(links, "larger"), ["larger"], "smaller")
    source_node = F.when(F.col("smaller") == F.col("least"), F.col("larger")).otherwise(
        F.col("smaller")
    )
    return joined.select(
        source_node.alias("larger"), F.col("least").alias("smaller")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbor has degree 1."""
    nodes = links.select(
        stack_rows(
            ["node", "is_larger"], [(F.col("larger"), True), (F.col("smaller"), False)]
        )
    )
    return (
        nodes.groupBy("node")
        .agg((F.bool_or("is_larger") & (F.count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )


@releases_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Return one edge from each node to the minimum id in its component, excluding self-loops."""
    links = materialize(
        links.where(F.col("larger") != F.col("smaller"))
        .select("larger", "smaller")
        .distinct()
    )
    while not _is_star_forest(links):
        for step in (large_star, small_star):
            previous, links = links, materialize(step(links))
            release(previous)
    return links
