"""Exact word counts of the training documents, split into a head that fits in task memory and an unbounded tail."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdfast.llm.support.texts import split_words, iter_text_chunks
from holdfast.session import materialize

CHUNK_BYTES = 4 * 2**20
# Buffer size at which a task pre-aggregates and flushes its counts before the shuffle.
PARTIAL_COUNT_BYTES = 10 * 2**20
# Longer words are excluded from the head to bound its size in bytes.
MAX_HEAD_WORD_BYTES = 64
SMOOTHING = 0.1


def _merge_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(counts)
    words = combined["word"].dictionary_encode()
    totals = np.bincount(words.indices.to_numpy(), combined["count"].to_numpy())
    return pa.record_batch({"word": words.dictionary, "count": totals.astype(np.int64)})


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        vocabulary, codes = split_words(chunk["text"])
        buffer.append(
            pa.record_batch(
                {
                    "word": vocabulary.cast(pa.binary()),
                    "count": np.bincount(codes.values),
                }
            )
        )
        if sum(counts.nbytes for counts in buffer) > PARTIAL_COUNT_BYTES:
            yield _merge_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_counts(buffer)


def build_count_histogram(counts: DataFrame) -> list[Row]:
    """Collect a log-scale histogram of counts in descending order: at most 250 buckets, each about 20% wide."""
    histogram = counts.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.min("count").alias("least"),
        F.count("*").alias("entries"),
        F.sum("count").alias("tokens"),
    )
    return sorted(histogram.collect(), reverse=True)


def min_head_count(histogram: list[Row], max_entries: int) -> int:
    """Return the lowest count cutoff that keeps at most `max_entries`, in whole `build_count_histogram` buckets."""
    running_totals = accumulate(bucket.entries for bucket in histogram)
    return min(
        (
            bucket.least
            for bucket, total in zip(histogram, running_totals)
            if total <= max_entries
        ),
        default=2**62,
    )


@dataclass(frozen=True)
class WordCounts:
    """Token frequencies. Each text is tokenized into ASCII-lowercased words followed by one end-of-text token.

    `head` holds the most frequent words and `tail` holds the rest, both with the schema (word, count).
    """

    head: pa.Table
    tail: DataFrame
    ends: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def of(cls, texts: DataFrame, max_head_words: int) -> WordCounts:
        partial_counts = texts.select("text").mapInArrow(
            _partial_counts, "word binary, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        histogram = build_count_histogram(counts)
        min_count = min_head_count(histogram, max_head_words)
        in_head = (F.col("count") >= min_count) & (
            F.length("word") <= MAX_HEAD_WORD_BYTES
        )
        num_texts = texts.count()
        return cls(
            head=counts.where(in_head).toArrow().combine_chunks(),
            tail=counts.where(~in_head),
            ends=num_texts,
            tokens=num_texts + sum(bucket.tokens for bucket in histogram),
            distinct_tokens=(num_texts > 0)
            + sum(bucket.entries for bucket in histogram),
        )

    def log_total(self) -> float:
        """Return log10 of the smoothed total count, reserving a single pseudo-count for all unseen tokens."""
        return math.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
