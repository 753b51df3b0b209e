"""Deduplication of redelivered stream records."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_locally(df: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle. Only the id column is sent to Python."""

    @F.arrow_udf("boolean")
    def is_first(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)[1]] = True
        return pa.array(mask)

    return df.where(is_first(id_column))


def deduplicate_deliveries(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, no matter how late an identical duplicate arrives. Only ids are kept in the state store.

    Unlike a batch query, a streaming query does not partially deduplicate before the shuffle. Deduplicating locally
    first prevents a burst of retries from overloading a single task.
    """
    return deduplicate_locally(stream, id_column).dropDuplicates([id_column])
