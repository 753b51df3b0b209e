"""Referential integrity checks for the store's tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import named
from holdfast.functions.numbers import percent
from holdfast.operators.store import Store
from holdfast.schema import KEY, STORE_TABLES


def _ids_by_table(store: Store, tables: Iterable[str]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            store[table].select(F.lit(table).alias("table_name"), KEY)
            for table in tables
        ),
    )


def find_orphan_rows(store: Store) -> DataFrame:
    """Return the table name and id of account, service and churn rows with no matching customer."""
    child_df = _ids_by_table(
        store, (table for table in STORE_TABLES if table != "customers")
    )
    child_df, customers_df = store.for_join(
        child_df, store["customers"].select(KEY, F.lit(True).alias("known"))
    )
    # Avoid an anti join: Spark would push it below the partitioning and sort the customers once per table.
    return (
        child_df.join(customers_df, KEY, "left")
        .where(F.col("known").isNull())
        .select("table_name", KEY)
    )


def compute_id_coverage(store: Store) -> DataFrame:
    """Count ids by the combination of tables they appear in (at most 15), using one shuffle of the ids only."""
    presence_flags = {
        f"in_{table}": F.bool_or(F.col("table_name") == table) for table in STORE_TABLES
    }
    total_customers = F.sum("customer_count").over(Window.partitionBy())
    return (
        _ids_by_table(store, STORE_TABLES)
        .groupBy(KEY)
        .agg(*named(presence_flags))
        .groupBy(*presence_flags)
        .agg(F.count("*").alias("customer_count"))
        .withColumn("share_pct", percent(F.col("customer_count"), total_customers))
    )
