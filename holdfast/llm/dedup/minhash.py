"""Cluster near duplicates using MinHash LSH banding, verification and connected components.

Three steps keep the cost linear for large clusters. Documents with identical shingle sets are collapsed into one
representative. Each representative is then compared with a single leader, which connects most clusters. Only buckets
that still contain multiple components are searched exhaustively, and only across components. Bucket size is not
capped: a document is pruned from a bucket only if it provably has no match there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.dedup.components import connected_components
from holdfast.llm.dedup.crowds import prune_large_groups
from holdfast.llm.dedup.sketches import MinHashSettings, compute_sketches
from holdfast.llm.dedup.verification import find_cross_side_edges
from holdfast.llm.support.texts import SMALL_BATCH_CONFIG
from holdfast.operators.skew import salted_join
from holdfast.session import materialize, releases_scratch, session_settings

# A bucket with more than this many documents outside its largest component is pruned before it is searched.
CROWD_ROWS = 256


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Return each row's doc_id, n_shingles and representative (the minimum doc_id with the same non-empty set)."""
    digests = sketches.select("doc_id", "n_shingles", "digest")
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("least"))
    representative = F.when(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("least")
    )
    joined = salted_join(digests, min_ids, ["digest"], "doc_id")
    return joined.select("doc_id", "n_shingles", representative.alias("representative"))


def _find_shared_buckets(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return (doc_id, band, bucket, leader) for buckets with multiple documents. The leader is the minimum doc_id."""
    band_signature = F.substring(
        "signature", F.col("band") * settings.band_rows + 1, settings.band_rows
    )
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    )
    # Encoding the band in the bucket id makes the rows of the job's largest shuffle a third narrower.
    bucket = F.pmod(
        F.xxhash64(band_signature), F.lit(2**62 // settings.bands)
    ) * settings.bands + F.col("band")
    doc_buckets = banded.select("doc_id", bucket.alias("bucket"))
    leaders = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets = salted_join(
        doc_buckets, leaders.where("leader < last").drop("last"), ["bucket"], "doc_id"
    )
    return shared_buckets.withColumn("band", F.col("bucket") % settings.bands)


def _group_by_leader(buckets: DataFrame) -> DataFrame:
    """Group documents by their most frequent bucket leader. They form the main side, and the leader the other side."""
    leader_counts = buckets.where("doc_id > leader").groupBy("doc_id", "leader").count()
    top_leader = F.max_by("leader", F.struct("count", F.bitwise_not("leader"))).alias(
        "group"
    )
    assignments = materialize(leader_counts.groupBy("doc_id").agg(top_leader))
    sizes = assignments.groupBy("group").agg(F.count("*").alias("main_rows"))
    leaders = sizes.withColumns({"doc_id": F.col("group"), "side": F.lit(1)})
    members = (
        salted_join(assignments, sizes, ["group"], "doc_id")
        .withColumn("side", F.lit(0))
        .unionByName(leaders)
    )
    return members.withColumns(
        {"band": F.lit(0), "main_side": F.lit(0), "other_rows": F.lit(1)}
    )


def _with_component(
    df: DataFrame, node_col: str, row_id: str, star_edges: DataFrame
) -> DataFrame:
    """Add the component_id of the node in `node_col`."""
    components = star_edges.select(
        F.col("larger").alias(node_col), F.col("smaller").alias("component_id")
    )
    joined = salted_join(df, components, [node_col], row_id, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", node_col))


def _filter_multi_side_groups(members: DataFrame) -> DataFrame:
    """Keep the members of groups with multiple sides, marking each group's largest side as its main side."""
    sizes = (
        members.groupBy("group", "side")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("side", F.struct("count", "side")).alias("main_side"),
            F.max("count").alias("main_rows"),
            (F.sum("count") - F.max("count")).alias("other_rows"),
        )
    )
    return salted_join(members, sizes.where("other_rows > 0"), ["group"], "doc_id")


def _find_cross_component_edges(
    buckets: DataFrame,
    star_edges: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Find edges between components that share a bucket, treating buckets as groups and components as sides."""
    labeled = _with_component(buckets.drop("leader"), "doc_id", "bucket", star_edges)
    labeled = materialize(
        labeled.withColumnsRenamed({"bucket": "group", "component_id": "side"})
    )
    members = materialize(_filter_multi_side_groups(labeled))
    is_large_group = F.col("other_rows") > CROWD_ROWS
    if not (
        large_groups := members.where(is_large_group).select(labeled.columns)
    ).isEmpty():
        pruned = materialize(
            prune_large_groups(large_groups, sketches, texts, settings)
        )
        members = members.where(~is_large_group).unionByName(
            _filter_multi_side_groups(pruned)
        )
    return find_cross_side_edges(members, sketches, texts, settings)


@releases_scratch
def near_duplicate_groups(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster documents by connecting pairs whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Returns doc_id, n_shingles, component_id (the minimum doc_id in the component) and kept (whether doc_id equals
    component_id) for each input row. Every edge is verified on the full shingle sets regardless of text length, and
    the threshold is inclusive.

    A null text, or one with no words, has an empty set and no edges. A row with a null doc_id also has no edges, and
    is kept with a null component_id. Duplicate rows get the same result. Each id should have one text; if it has
    several, it can match through any of them. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with session_settings(documents.sparkSession, SMALL_BATCH_CONFIG):
        sketches = materialize(compute_sketches(texts, settings))
    assignments = materialize(_with_representatives(sketches))
    representatives = sketches.join(
        assignments.where("doc_id = representative"), "doc_id", "left_semi"
    )
    representatives = materialize(representatives.dropDuplicates(["doc_id", "digest"]))
    buckets = materialize(_find_shared_buckets(representatives, settings))
    candidates = materialize(
        texts.join(
            buckets.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
    )

    star_edges = connected_components(
        find_cross_side_edges(
            _group_by_leader(buckets), representatives, candidates, settings
        )
    )
    cross_component_edges = _find_cross_component_edges(
        buckets, star_edges, representatives, candidates, settings
    )
    star_edges = connected_components(star_edges.unionByName(cross_component_edges))

    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    assignments = assignments.withColumn(
        "representative", F.coalesce("representative", "doc_id")
    )
    return _with_component(assignments, "representative", "doc_id", star_edges).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row with the minimum doc_id from each cluster in `near_duplicate_groups`, with all its columns.

    All rows with a null doc_id are kept.
    """
    duplicate_ids = (
        near_duplicate_groups(documents, settings).where("NOT kept").select("doc_id")
    )
    keyed = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ranked = (
        keyed.where("doc_id IS NOT NULL")
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("repeat_no", row_num)
    )
    return (
        ranked.where("repeat_no = 1")
        .select("row.*")
        .union(documents.where(F.col("doc_id").isNull()))
    )
