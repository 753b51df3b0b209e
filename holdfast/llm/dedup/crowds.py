"""Prune large LSH buckets where many unrelated documents collide because they share boilerplate.

Searching a bucket is quadratic in its size. A shingle exclusive to one document cannot be in any intersection, so
counting each document's exclusive shingles rules out most pairs in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.dedup.sketches import (
    CHUNK_BYTES,
    MinHashSettings,
    compute_shingle_sets,
)
from holdfast.llm.support.texts import iter_text_chunks
from holdfast.operators.skew import salted_join

# Sentinel value. Other sides are identified by a doc_id, which is assumed never to be the minimum long.
DISSIMILAR_SIDE = -(2**63)


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count, per doc_id, the shingles that appear in no other input text. Documents with none are omitted."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            sets = compute_shingle_sets(chunk["text"], shingle_words)
            shingles, first_idx, counts = np.unique(
                sets.values.view(np.int64), return_index=True, return_counts=True
            )
            first_doc_ids = chunk["doc_id"].take(sets.owners()[first_idx])
            yield pa.record_batch(
                {"shingle": shingles, "doc_id": first_doc_ids, "holders": counts}
            )

    return (
        texts.mapInArrow(
            count_doc_frequencies, "shingle long, doc_id long, holders long"
        )
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )


def prune_large_groups(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Reduce the cross-side pairs in materialized (doc_id, group, side, ...) rows without losing any edges.

    At threshold t, a document whose fraction of exclusive shingles exceeds 1 - t cannot match and is dropped. Two
    documents that both exceed (1 - t) / (1 + t) cannot match each other, so all such documents move to one side.
    """
    doc_ids = members.select("doc_id").distinct()
    exclusive_counts = _count_exclusive_shingles(
        texts.join(doc_ids, "doc_id", "left_semi"), settings.shingle_words
    )
    shingle_counts = exclusive_counts.join(
        sketches.select("doc_id", "n_shingles"), "doc_id"
    )
    limit = (100 - settings.min_percent) * F.col("n_shingles")
    is_unmatchable, is_dissimilar = (
        F.col("private") * scale > limit for scale in (100, 100 + settings.min_percent)
    )
    return (
        salted_join(members, shingle_counts, ["doc_id"], "group", "left")
        .where(~is_unmatchable.eqNullSafe(True))
        .withColumn(
            "side", F.when(is_dissimilar, DISSIMILAR_SIDE).otherwise(F.col("side"))
        )
        .select(members.columns)
    )
