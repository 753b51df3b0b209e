"""Aggregation of per-partition vectors, such as counts or model weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_partitions(
    df: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply `compute_vector` to each partition and sum the vectors in a shuffle. Collects at most `size` rows."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(float)}
        )

    partial_sums = df.mapInArrow(emit_nonzero_entries, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
