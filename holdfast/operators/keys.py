"""Per-key operations that stay balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.session import checkpoint


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    With partial aggregation, a hot key shuffles only one row per task.
    """
    values = F.struct(*(column for column in df.columns if column not in keys))
    output_cols = [
        column if column in keys else f"newest.{column}" for column in df.columns
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, F.struct(*order_by)).alias("newest"))
        .select(*output_cols)
    )


def _partition_by_range(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by (key, order_by), one range per shuffle partition, and add the partition id as ``range_no``."""
    # Checkpoint to pin the range boundaries, which could change on recomputation.
    return checkpoint(
        df.repartitionByRange(key, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )


def with_previous(
    df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of `value_cols` from the preceding row with the same key; null for a key's first row.

    A window per key would sort all rows of a hot key in one task. Instead, rows are range-partitioned by
    (key, order_by) and windowed per partition. A partition's first row takes the previous partition's last row.
    `order_by` must be unique within a key. `df` is read twice, once to sample the range boundaries.
    """
    ranged = _partition_by_range(df, key, order_by)
    payload = F.struct(key, *value_cols)
    boundary_rows = (
        ranged.groupBy("range_no")
        .agg(F.max_by(payload, F.struct(key, *order_by)).alias("last_row"))
        .select(
            "range_no",
            F.lag("last_row").over(Window.orderBy("range_no")).alias("handed_over"),
        )
    )
    previous = F.coalesce("within_range", "handed_over")
    return (
        ranged.withColumn(
            "within_range",
            F.lag(payload).over(Window.partitionBy("range_no").orderBy(key, *order_by)),
        )
        .join(F.broadcast(boundary_rows), "range_no")
        .select(
            *df.columns,
            F.when(previous[key].eqNullSafe(F.col(key)), previous).alias("previous"),
        )
    )


def with_rank(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based ``rank`` within each key and the key's row count as ``key_rows``. For low-cardinality keys.

    As in `with_previous`, each range partition is windowed separately. Its row numbers are then offset by the key's
    row count in earlier partitions.
    """
    ranged = _partition_by_range(df, key, order_by)
    by_key = Window.partitionBy(key)
    offset = F.sum("count").over(by_key.orderBy("range_no")) - F.col("count")
    total = F.sum("count").over(by_key)
    offsets = (
        ranged.groupBy(key, "range_no")
        .count()
        .withColumns({"before": offset, "key_rows": total})
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy(key, "range_no").orderBy(*order_by))
        - 1
    )
    return ranged.join(F.broadcast(offsets), [key, "range_no"]).select(
        *df.columns, rank.alias("rank"), "key_rows"
    )
