"""Exact subword bigram counts, split into a frequent head that fits in task memory and an unbounded tail table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.language_model.training import CHUNK_BYTES, IdColumn
from holdfast.llm.language_model.vocabulary import Vocabulary
from holdfast.llm.language_model.word_counts import (
    build_count_histogram,
    min_head_count,
)
from holdfast.llm.support.sums import sum_over_partitions
from holdfast.llm.support.texts import iter_text_chunks
from holdfast.operators.skew import salted_join
from holdfast.session import materialize


def count_pairs(
    encoded: DataFrame, vocabulary: Vocabulary, codec: IdColumn, max_head_pairs: int
) -> tuple[Vocabulary, DataFrame]:
    """Count bigrams in ``ids``. Return the vocabulary with the most frequent ones, and the rest as (pair, gain)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES, "ids"):
            yield vocabulary.pair_counts(vocabulary.targets(codec.unpack(chunk["ids"])))

    def sum_by_class(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(len(vocabulary.class_counts), np.int64)
        for batch in batches:
            np.add.at(
                totals,
                vocabulary.class_cells(batch["pair"].to_numpy()),
                batch["count"].to_numpy(),
            )
        return totals

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"pair": batch["pair"], "gain": vocabulary.gains(batch)})
            for batch in batches
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "pair long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    )
    in_head = F.col("count") >= min_head_count(
        build_count_histogram(counts), max_head_pairs
    )
    class_counts = sum_over_partitions(
        counts, sum_by_class, len(vocabulary.class_counts)
    )
    tail = counts.where(~in_head).mapInArrow(compute_gains, "pair long, gain double")
    return vocabulary.with_pairs(counts.where(in_head).toArrow(), class_counts), tail


def compute_tail_gains(
    encoded: DataFrame, vocabulary: Vocabulary, codec: IdColumn, tail: DataFrame
) -> DataFrame:
    """Compute ``tail_gain`` per ``row_no``: the natural log probability added by pairs outside the vocabulary head."""

    def extract_tail_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES, "ids"):
            targets = vocabulary.targets(codec.unpack(chunk["ids"]))
            pairs = targets._replace(values=vocabulary.pairs(targets))
            tail_pairs = pairs.where(vocabulary.head_places(pairs.values) < 0)
            yield pa.record_batch(
                {
                    "row_no": chunk["row_no"].take(tail_pairs.owners()),
                    "pair": tail_pairs.values,
                }
            )

    pairs = materialize(
        encoded.select("row_no", "ids").mapInArrow(
            extract_tail_pairs, "row_no long, pair long"
        )
    )
    return (
        salted_join(pairs, tail, ["pair"], "row_no")
        .groupBy("row_no")
        .agg(F.sum("gain").alias("tail_gain"))
    )
