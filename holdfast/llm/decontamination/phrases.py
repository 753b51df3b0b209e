"""Extract search phrases (word n-grams) from a benchmark, in blocks small enough to broadcast to every task."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import hash_bucket
from holdfast.llm.decontamination.fm_index import NO_SYMBOL
from holdfast.llm.support.ragged import Ragged, concat_ranges
from holdfast.llm.support.texts import NOT_ALPHANUMERIC, split_words


class Phrases(NamedTuple):
    """The distinct word n-grams of a set of benchmark items."""

    vocabulary: pa.Array
    words: np.ndarray  # one row of vocabulary indices per phrase, padded with NO_SYMBOL
    items: (
        Ragged  # per phrase, the indices into `item_ids` of the items that contain it
    )
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Phrases:
        """Extract all n-grams of `window` words. A shorter item becomes one phrase, unless it has no words."""
        vocabulary, codes = split_words(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC
        )
        counts = np.maximum(codes.lengths - window + 1, codes.lengths > 0)
        item_idx = np.repeat(np.arange(items.num_rows), counts)
        offsets = concat_ranges(codes.bounds[:-1], counts)[:, None] + np.arange(window)
        ngrams = np.where(
            offsets < codes.bounds[item_idx + 1, None],
            codes.values.take(offsets, mode="clip"),
            NO_SYMBOL,
        )
        words, phrase_idx = np.unique(ngrams, axis=0, return_inverse=True)
        order = np.argsort(phrase_idx)
        phrase_items = Ragged.grouped(item_idx[order], phrase_idx[order], len(words))
        return cls(vocabulary, words, phrase_items, items["item_id"].combine_chunks())


def split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into blocks of at most `block_bytes` plus the size of the largest item."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    size = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    items = items.withColumns({"size": size, "draw": F.xxhash64("item_id", "text")})
    total_size, max_item_size = (
        value or 0 for value in items.agg(F.sum("size"), F.max("size")).first()
    )
    n_blocks, max_block_size = 1, total_size
    while max_block_size > block_bytes + max_item_size:
        n_blocks = max(n_blocks + 1, math.ceil(n_blocks * max_block_size / block_bytes))
        max_block_size = (
            items.groupBy(hash_bucket("draw", "block", n_blocks))
            .sum("size")
            .agg(F.max("sum(size)"))
            .first()[0]
        )
    return [
        items.where(hash_bucket("draw", "block", n_blocks) == i).select(
            "item_id", "text"
        )
        for i in range(n_blocks)
    ]
