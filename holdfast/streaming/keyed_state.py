"""Track the latest record per key in streaming state, so a batch only accesses the state buckets of its own keys.

Spark calls Python once per state group, which costs far more than processing a record. Keys are therefore hashed into
a fixed number of buckets, and each group is one bucket holding the records of all its keys.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from holdfast.functions.hashing import hash_bucket

# A checkpoint is only valid for the bucket count that the stream was started with.
STATE_BUCKETS = 4096
_SORTABLE_CHARS = 17


def _to_sortable_string(number: Column) -> Column:
    """Encode a long as a fixed-width string that preserves numeric order, with nulls first."""
    digits = F.lpad(F.hex(number.bitwiseXOR(-(2**63))), _SORTABLE_CHARS - 1, "0")
    return F.coalesce(F.concat(F.lit("1"), digits), F.lit("0" * _SORTABLE_CHARS))


def _get_latest_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest entry per key in each Arrow batch, so a hot key does not overload a single task."""
    for batch in batches:
        latest = (
            pa.table(batch)
            .group_by("key", use_threads=False)
            .aggregate([("entry", "max")])
        )
        yield from pa.table(
            {"key": latest["key"], "entry": latest["entry_max"]}
        ).to_batches()


def track_latest_records(
    seed_df: DataFrame,
    updates_df: DataFrame,
    key_column: str,
    order_by: Sequence[Column],
    value_columns: Sequence[str],
) -> DataFrame:
    """For each key updated in a batch, emit the `value_columns` of its latest record ``before`` and ``after`` it.

    Both inputs are streams. `seed_df` holds the initial records, one per key, and must arrive entirely in the first
    batch. Updates are ordered by the long columns in `order_by`, nulls first. An update whose `order_by` values are
    all null ranks below a seed record, so it only looks that record up. ``before`` is null for a key with no record.
    """

    def encode_entry(sort_columns: Sequence[Column], is_seed: bool) -> Column:
        return F.concat(
            *map(_to_sortable_string, sort_columns),
            F.lit(str(int(is_seed))),
            F.to_json(F.struct(*value_columns)),
        ).alias("entry")

    seed_flag_index = _SORTABLE_CHARS * len(order_by)

    def update_state(
        bucket: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = dict(json.loads(zlib.decompress(state.get[0]))) if state.exists else {}
        incoming = {}
        for pdf in pdfs:
            for key, entry in zip(pdf["key"].tolist(), pdf["entry"].tolist()):
                target = stored if entry[seed_flag_index] == "1" else incoming
                target[key] = max(target.get(key, ""), entry)
        change_rows = [
            (key, stored.get(key), max(stored.get(key, ""), entry))
            for key, entry in incoming.items()
        ]
        stored.update((key, after) for key, _, after in change_rows)
        state.update(
            (
                zlib.compress(
                    json.dumps(list(stored.items())).encode(), zlib.Z_BEST_SPEED
                ),
            )
        )
        if change_rows:
            yield pd.DataFrame(change_rows, columns=["key", "before", "after"])

    seed_entries = seed_df.select(
        F.col(key_column).alias("key"),
        encode_entry([F.lit(None).cast("long")] * len(order_by), True),
    )
    update_entries = updates_df.select(
        F.col(key_column).alias("key"), encode_entry(order_by, False)
    )
    changes = (
        seed_entries.union(
            update_entries.mapInArrow(_get_latest_in_batch, "key string, entry string")
        )
        .withColumn("bucket", hash_bucket("key", "state", STATE_BUCKETS))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state,
            "key string, before string, after string",
            "held binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    schema = seed_df.select(*value_columns).schema
    record_columns = (
        F.from_json(F.substr(name, F.lit(seed_flag_index + 2)), schema).alias(name)
        for name in ("before", "after")
    )
    return changes.select(F.col("key").alias(key_column), *record_columns)
