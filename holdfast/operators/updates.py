"""Validate the update feed of full customer records and merge it into the store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import schema
from holdfast.functions.cells import converted, is_blank
from holdfast.functions.columns import without_codegen, count_true, posexplode_non_empty
from holdfast.functions.numbers import zero_if_null
from holdfast.operators.keys import get_latest_per_key
from holdfast.operators.store import Store
from holdfast.schema import ATTRIBUTES, KEY, RECORD_COLUMNS, STORE_TABLES
from holdfast.session import small_frame

RECENCY = ("exported_at", "update_id")

DOCUMENTED_VALUES = {
    "senior_citizen": (0, 1),
    **dict.fromkeys(
        ("partner", "dependents", "paperless_billing", "churn"), schema.YES_NO
    ),
    "contract": schema.CONTRACTS,
    "internet_service": schema.INTERNET_SERVICES,
    "payment_method": schema.PAYMENT_METHODS,
}
VALIDATION_STATUSES = ("missing", "unreadable", "unexpected", "ok")
_MISSING, _UNREADABLE, _UNEXPECTED, _OK = range(len(VALIDATION_STATUSES))


def get_updates_without_id(updates_df: DataFrame) -> DataFrame:
    """Return the updates with no customer id, deduplicated by ``update_id``."""
    return updates_df.where(is_blank(F.col(KEY))).dropDuplicates(["update_id"])


def cast_updates(
    updates_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Drop updates with no customer id and cast the attributes to the store's types."""
    typed_columns = [converted(name, F.col(name)).alias(name) for name in attributes]
    return updates_df.where(~is_blank(F.col(KEY))).select(KEY, *RECENCY, *typed_columns)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest record for each customer, regardless of arrival order."""
    return get_latest_per_key(cast_updates(updates_df), [KEY], RECENCY)


def upsert_records(store: Store, records_df: DataFrame) -> Store:
    """Return a new store with the records upserted into each table. Expects one record per customer."""
    incoming_store = Store.from_records(records_df)
    return Store(
        lambda name: store[name]
        .join(records_df, KEY, "left_anti")
        .union(incoming_store[name]),
        store.buckets,
    )


def _join_stored_and_incoming(
    store: Store, records_df: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the full outer join of stored attributes and ``incoming`` records, plus a presence flag per table."""
    stored_dfs = [
        store[table].withColumn(f"had_{table}", F.lit(True)) for table in STORE_TABLES
    ]
    joined_df = full_outer_join(
        [*stored_dfs, records_df.select(KEY, F.struct(*ATTRIBUTES).alias("incoming"))]
    )
    return joined_df, {
        table: F.col(f"had_{table}").isNotNull() for table in STORE_TABLES
    }


def diff_store(store: Store, records_df: DataFrame) -> DataFrame:
    """Return the change type and changed columns for each id that replacing the store with `records_df` would affect.

    An attribute is treated as null if its table lacks the id. ``changed_columns`` is empty for added and dropped ids.
    """
    joined_df, presence_flags = _join_stored_and_incoming(store, records_df)
    incoming = F.col("incoming")
    num_tables_present = count_true(presence_flags.values())
    differing_columns = F.array_compact(
        F.array(
            *(
                F.when(~incoming[name].eqNullSafe(F.col(name)), name)
                for name in ATTRIBUTES
            )
        )
    )
    change_type = (
        F.when(num_tables_present == 0, "added")
        .when(incoming.isNull(), "dropped")
        .when(num_tables_present < len(presence_flags), "completed")
        .when(F.size(differing_columns) > 0, "changed")
    )
    changed_columns = (
        F.when((num_tables_present > 0) & incoming.isNotNull(), differing_columns)
        .otherwise(F.array())
        .alias("changed_columns")
    )
    return joined_df.select(
        KEY, change_type.alias("change_type"), changed_columns
    ).dropna(subset="change_type")


def merge_records(store: Store, records_df: DataFrame) -> DataFrame:
    """Return the merged attributes, ``change_type`` and ``in_<table>`` flags for every stored or incoming id.

    A single outer join produces both the change report and, via `split_into_tables`, the updated tables.
    """
    joined_df, presence_flags = _join_stored_and_incoming(store, records_df)
    stored = F.struct(*ATTRIBUTES)
    incoming = F.col("incoming")
    has_no_update = incoming.isNull()
    num_tables_present = count_true(presence_flags.values())
    change_type = (
        F.when(has_no_update, "kept")
        .when(num_tables_present == 0, "inserted")
        .when(
            (num_tables_present == len(presence_flags)) & incoming.eqNullSafe(stored),
            "unchanged",
        )
        .otherwise("updated")
    )
    return joined_df.select(
        KEY,
        *(
            F.when(has_no_update, F.col(name)).otherwise(incoming[name]).alias(name)
            for name in ATTRIBUTES
        ),
        change_type.alias("change_type"),
        *(
            (~has_no_update | was_present).alias(f"in_{table}")
            for table, was_present in presence_flags.items()
        ),
    )


def full_outer_join(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the full outer join of DataFrames with unique ids, shuffling each one once.

    Chained full outer joins would reshuffle the growing intermediate result before each subsequent join.
    """
    ids_df = reduce(DataFrame.union, (df.select(KEY) for df in dfs)).distinct()
    return reduce(lambda left, right: left.join(right, KEY, "left"), dfs, ids_df)


def split_into_tables(merged_df: DataFrame) -> Store:
    """Split the output of `merge_records` into the four store tables."""
    return Store(
        lambda name: merged_df.where(F.col(f"in_{name}")).select(
            KEY, *STORE_TABLES[name]
        )
    )


def _validation_status_index(name: str) -> Column:
    """Return the index of the first status in `VALIDATION_STATUSES` that applies to the column's value."""
    raw_value = F.col(name)
    typed_value = converted(name, raw_value)
    status = F.when(is_blank(raw_value), _MISSING)
    if name in schema.NUMBER_TYPES:
        status = status.when(typed_value.isNull(), _UNREADABLE)
    if name in DOCUMENTED_VALUES:
        status = status.when(~typed_value.isin(*DOCUMENTED_VALUES[name]), _UNEXPECTED)
    elif name == "tenure":
        status = status.when(~typed_value.between(0, schema.MAX_TENURE), _UNEXPECTED)
    return status.otherwise(_OK)


def validation_report(updates_df: DataFrame) -> DataFrame:
    """Count the distinct updates with a missing, unreadable, unexpected or valid value in each column."""
    # Deduplicate redelivered updates only after reducing each record to one status byte per column.
    statuses = without_codegen(
        F.array(*map(_validation_status_index, RECORD_COLUMNS)).cast("array<tinyint>")
    ).alias("verdicts")
    pattern_counts_df = (
        updates_df.select("update_id", statuses).distinct().groupBy("verdicts").count()
    )
    status_counts_df = (
        pattern_counts_df.select(
            posexplode_non_empty("verdicts").alias("column_no", "verdict"), "count"
        )
        .groupBy("column_no")
        .pivot("verdict", list(range(len(VALIDATION_STATUSES))))
        .sum("count")
    )
    columns_df = small_frame(
        updates_df.sparkSession,
        enumerate(RECORD_COLUMNS),
        "column_no int, column_name string",
    )
    return columns_df.join(status_counts_df, "column_no", "left").select(
        "column_name",
        *(
            zero_if_null(F.col(str(index))).alias(f"{status}_count")
            for index, status in enumerate(VALIDATION_STATUSES)
        ),
    )
