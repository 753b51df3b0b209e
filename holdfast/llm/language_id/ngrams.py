"""Sparse, L2-normalised TF-IDF vectors of hashed character n-grams, computed over the full text."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.support.ragged import Ragged, run_start_mask
from holdfast.llm.support.texts import code_points

CHUNK_BYTES = 2**18
FEATURE_BITS = 15
NUM_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3
SPACE = ord(" ")


class SparseRows(NamedTuple):
    """Sparse matrix with one row per text: distinct feature indices in ascending order, and their weights."""

    features: Ragged
    weights: np.ndarray

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return Ragged(values, self.features.bounds).sums(np.float32)

    def dot(self, dense_rows: np.ndarray) -> np.ndarray:
        """Return the dot product of each sparse row with each dense row, as a matrix with one row per text."""
        products = [
            self._sums(row.take(self.features.values) * self.weights)
            for row in dense_rows
        ]
        return np.array(products).reshape(len(dense_rows), len(self.features.lengths)).T

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Sum the rows selected by `mask` into a dense vector."""
        return np.bincount(
            self.features.values,
            self.weights * np.repeat(mask, self.features.lengths),
            NUM_FEATURES,
        )

    def tf_idf(self, idf: np.ndarray) -> SparseRows:
        """Convert counts to L2-normalised TF-IDF vectors, using sublinear term frequency (1 + log(count))."""
        weights = (1 + np.log(self.weights)) * idf.take(self.features.values)
        norms = np.sqrt(self._sums(weights * weights))
        return SparseRows(
            self.features, weights / np.repeat(norms, self.features.lengths)
        )


def _extract_letters(texts: pa.Array) -> Ragged:
    """Extract lowercased letters and marks, with one space around each run. Texts with no letters become empty."""
    chars = code_points(texts)
    char_counts = np.bincount(chars.values)
    lowercase_map = np.full(len(char_counts), SPACE, np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    has_letter = Ragged(is_letter.take(chars.values), chars.bounds).sums(np.int64) > 0
    suffixed = Ragged(lowercase_map.take(chars.values), chars.bounds).closed_with(SPACE)
    padded = Ragged(
        np.insert(suffixed.values, suffixed.bounds[:-1], SPACE),
        suffixed.bounds + np.arange(len(suffixed.bounds)),
    )
    keep_mask = run_start_mask(padded.values) | (padded.values != SPACE)
    keep_mask[padded.bounds[:-1]] = True
    return padded.where(keep_mask & np.repeat(has_letter, padded.lengths))


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of length 1 to 3 in each text. Texts must not be null."""
    letters = _extract_letters(texts)
    # Pack the text index and feature index into one key so that a single sort counts the n-grams of all texts.
    key_dtype = np.promote_types(
        np.uint32, np.min_scalar_type((len(texts) + 1) << FEATURE_BITS)
    )
    text_keys = np.arange(len(texts) + 1, dtype=key_dtype) << FEATURE_BITS
    prefixes = np.repeat(text_keys[:-1], letters.lengths)
    hashes = np.zeros(len(letters.values) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + letters.values[offset:]) * np.uint32(0x9E3779B1)
        keys.append(
            (prefixes[offset:] | hashes >> (32 - FEATURE_BITS))[
                prefixes[: len(hashes)] == prefixes[offset:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    features = Ragged(
        (keys[run_starts] % NUM_FEATURES).astype(np.intp),
        np.searchsorted(keys[run_starts], text_keys),
    )
    return SparseRows(
        features, np.diff(run_starts, append=len(keys)).astype(np.float32)
    )
