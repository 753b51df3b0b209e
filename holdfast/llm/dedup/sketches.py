"""Shingle sets and the compact sketches used to filter candidate pairs before exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from holdfast.llm.support.ragged import (
    Ragged,
    lengths_to_bounds,
    run_start_mask,
    concat_ranges,
)
from holdfast.llm.support.texts import (
    as_bytes,
    binary_array,
    split_words,
    iter_text_chunks,
)

# Small enough that a chunk's shingles stay in the CPU cache while every hash function is applied.
CHUNK_BYTES = 2**19
PARITY_BITS = 1024
# Probability that signature verification rejects a pair whose similarity is exactly at the threshold.
VERIFICATION_ERROR_RATE = 1e-9
SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature binary, parity binary"
)


@dataclass(frozen=True)
class MinHashSettings:
    """Shingle size, similarity threshold and LSH banding parameters for near-duplicate detection.

    With the default bands, the probability that a pair shares no band is 5 in 10 million at 80% similarity, and 1 in
    7 billion at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_rows: int = 6
    seed: int = 42

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def least_agreement(self) -> int:
        """Return the minimum number of matching MinHash values required to pass signature verification."""
        n, p = self.hashes, self.min_percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= VERIFICATION_ERROR_RATE for cdf in accumulate(binomial_pmf))

    def is_link(
        self, intersection_size: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection_size >= self.min_percent * (
            size_sum - intersection_size
        )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles of `shingle_words` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shorter text is one shingle, unless it has no words.
    """
    vocabulary, codes = split_words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(vocabulary)), np.uint64
    )[codes.values]
    counts = np.maximum(codes.lengths - shingle_words + 1, codes.lengths > 0)
    starts = concat_ranges(codes.bounds[:-1], counts)
    text_ends = np.repeat(codes.bounds[1:], counts)
    hashes = word_hashes[starts]
    for offset in range(1, shingle_words):
        hashes = _mix64(hashes) + word_hashes.take(starts + offset, mode="clip") * (
            starts + offset < text_ends
        )
    shingles = Ragged(_mix64(hashes), lengths_to_bounds(counts))
    for i in range(len(texts)):
        shingles.sequence(i).sort()
    is_first_occurrence = run_start_mask(shingles.values)
    is_first_occurrence[shingles.bounds[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)


def compute_signatures(sets: Ragged, settings: MinHashSettings) -> np.ndarray:
    """Compute MinHash signatures with the universal family ``(a * x + b) mod 2**32``, keeping one byte per minimum."""
    multipliers, offsets = np.random.default_rng(settings.seed).integers(
        2**32, size=(2, settings.hashes), dtype=np.uint32
    )
    is_nonempty = sets.lengths > 0
    keys = sets.values.astype(np.uint32)
    starts = sets.bounds[:-1][is_nonempty]
    hashed = np.empty_like(keys)
    min_hashes = np.empty((settings.hashes, len(starts)), np.uint32)
    for row, multiplier, offset in zip(min_hashes, multipliers | np.uint32(1), offsets):
        np.add(np.multiply(keys, multiplier, out=hashed), offset, out=hashed)
        np.minimum.reduceat(hashed, starts, out=row)
    signatures = np.zeros((len(is_nonempty), settings.hashes), np.uint8)
    signatures[is_nonempty] = _mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8)
    return signatures


def compute_parity_bitmaps(sets: Ragged) -> np.ndarray:
    """Compute one bitmap per set, in which each shingle flips one bit.

    Shared shingles flip the same bits, so the Hamming distance is a lower bound on the symmetric difference size.
    """
    bit_indices = sets.owners() * PARITY_BITS + (
        sets.values % np.uint64(PARITY_BITS)
    ).astype(np.int64)
    flip_counts = np.bincount(bit_indices, minlength=len(sets.lengths) * PARITY_BITS)
    return np.packbits((flip_counts & 1).astype(np.uint8)).reshape(-1, PARITY_BITS // 8)


def _to_binary_rows(matrix: np.ndarray) -> pa.Array:
    return binary_array(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute the shingle count, 128-bit set digest, signature and parity bitmap for each (doc_id, text) row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            sets = compute_shingle_sets(chunk["text"], settings.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.lengths,
                    "digest": [
                        xxhash.xxh3_128_digest(sets.sequence(i))
                        for i in range(chunk.num_rows)
                    ],
                    "signature": _to_binary_rows(compute_signatures(sets, settings)),
                    "parity": _to_binary_rows(compute_parity_bitmaps(sets)),
                }
            )

    return texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)
