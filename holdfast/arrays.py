"""Helpers for converting between Arrow list columns and NumPy matrices, and for splitting Arrow batch streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_feature_major_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per feature."""
    return np.ascontiguousarray(to_matrix(vectors, width).T)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one vector per row."""
    num_rows, width = matrix.shape
    return to_list_array(np.full(num_rows, width), pa.array(matrix.ravel()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Build a list column by splitting `values` into consecutive segments of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def iter_slices(
    batches: Iterable[pa.RecordBatch], slice_size: int
) -> Iterator[pa.Table]:
    """Rebatch a stream into tables of `slice_size` rows. The last table may be smaller."""
    buffer = None
    for batch in map(pa.table, batches):
        buffer = pa.concat_tables([buffer, batch]) if buffer else batch
        while len(buffer) >= slice_size:
            yield buffer[:slice_size]
            buffer = buffer[slice_size:]
    if buffer:
        yield buffer


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a stream into (key, batches) pairs. The stream must be sorted by the integer column `key_col`."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, lengths = np.unique(
                batch[key_col].to_numpy(), return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, lengths)

    return groupby(split_by_key(), lambda chunk: chunk[key_col][0].as_py())
