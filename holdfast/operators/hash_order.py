"""Exact ranks and split boundaries in `hashing.order_key` order, without a single-partition sort of the table.

Hash digests are uniformly distributed regardless of the ids, so their prefixes divide a table into evenly sized,
ordered buckets that can be counted instead of sorted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import count_true

DIGITS_PER_PASS = 3
DIGEST_DIGITS = 32
NUMBERING_DIGITS = 4
MAX_COLLECTED_KEYS = 10_000


@dataclass(frozen=True, eq=False)
class SplitBoundaries:
    """The row count of each class and the sort keys at which its consecutive splits end."""

    key: Column
    group: str
    sizes: dict[int, int]
    last_keys: dict[int, list[str]]

    def is_beyond(self, boundary_index: int) -> Column:
        """Return whether a row sorts after the given boundary of its class. Requires no join or shuffle."""
        cases = [
            F.when(F.col(self.group) == group, keys[boundary_index])
            for group, keys in self.last_keys.items()
        ]
        return self.key > F.coalesce(*cases, F.lit(""))

    def passed(self, boundary_indices: range) -> Column:
        """Count how many of the given boundaries precede a row."""
        return count_true(map(self.is_beyond, boundary_indices))


@dataclass
class _RankTarget:
    """Search state for one boundary: the `rank`-th of the `size` rows in a class whose key starts with `prefix`."""

    group: int
    rank: int
    size: int
    prefix: str = ""

    def narrow(self, buckets: dict[int, list[tuple[str, int]]]) -> None:
        for prefix, size in buckets[self.group]:
            if prefix.startswith(self.prefix):
                if self.rank <= size:
                    self.prefix, self.size = prefix, size
                    return
                self.rank -= size


def _count_buckets(
    keys_df: DataFrame, bucket: Column
) -> dict[int, list[tuple[str, int]]]:
    counts = keys_df.groupBy("class", bucket).count().toArrow()
    buckets = defaultdict(list)
    for group, prefix, size in sorted(
        zip(*(column.to_pylist() for column in counts.columns))
    ):
        buckets[group].append((prefix, size))
    return buckets


def find_split_boundaries(
    df: DataFrame,
    key: Column,
    group_col: str,
    get_ranks: Callable[[int], Sequence[int]],
    max_collected: int = MAX_COLLECTED_KEYS,
) -> SplitBoundaries:
    """Find the boundaries that give exact split sizes for each class in the low-cardinality column `group_col`.

    `get_ranks` maps a class size to the number of rows before each boundary. Each pass counts rows by a longer key
    prefix within the buckets that contain a boundary, until those buckets are small enough to collect their full
    keys. Only counts are shuffled, and a trillion rows take four passes.
    """
    keys_df = df.select(F.col(group_col).alias("class"), key.alias("sort_key"))
    digits = DIGITS_PER_PASS
    buckets = _count_buckets(keys_df, F.substring("sort_key", 1, digits))
    sizes = {
        group: sum(size for _, size in counts) for group, counts in buckets.items()
    }
    by_group = {
        group: [_RankTarget(group, rank, size) for rank in get_ranks(size)]
        for group, size in sizes.items()
    }
    # A boundary before the first row keeps the empty key, which sorts before every row.
    pending = [
        target for targets in by_group.values() for target in targets if target.rank > 0
    ]
    for target in pending:
        target.narrow(buckets)
    is_last_pass = not pending
    while not is_last_pass:
        matched_df = keys_df.where(
            F.substring("sort_key", 1, digits).isin(
                sorted({target.prefix for target in pending})
            )
        )
        is_last_pass = (
            max(target.size for target in pending) <= max_collected
            or digits >= DIGEST_DIGITS
        )
        digits += DIGITS_PER_PASS
        buckets = _count_buckets(
            matched_df,
            F.col("sort_key") if is_last_pass else F.substring("sort_key", 1, digits),
        )
        for target in pending:
            target.narrow(buckets)
    return SplitBoundaries(
        key,
        group_col,
        sizes,
        {
            group: [target.prefix for target in targets]
            for group, targets in by_group.items()
        },
    )


def with_position(df: DataFrame, key: Column) -> DataFrame:
    """Add a contiguous, zero-based ``position`` column ordered by `key`. Scans `df` twice."""
    bucketed_df = df.withColumn("sort_key", key).withColumn(
        "bucket", F.substring("sort_key", 1, NUMBERING_DIGITS)
    )
    # The unpartitioned window covers at most 16 ** NUMBERING_DIGITS rows, regardless of input size.
    rows_before = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("bucket")
        .count()
        .select("bucket", rows_before.alias("offset"))
    )
    position = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("bucket").orderBy("sort_key"))
        - 1
    )
    return bucketed_df.join(F.broadcast(offsets_df), "bucket").select(
        *df.columns, position.alias("position")
    )
