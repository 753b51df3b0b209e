"""The customer store: four tables, each with one row per customer."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame

from holdfast.functions import customer
from holdfast.schema import KEY, STORE_TABLES
from holdfast.session import co_partition


class Store:
    """Provides the store's tables by name, along with their bucket count if they are bucketed.

    Tables are loaded lazily, so a job depends only on those it reads.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], buckets: int | None = None
    ):
        self._open_table = cache(load_table)
        self.buckets = buckets

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def from_records(cls, records_df: DataFrame) -> Store:
        """Normalise full customer records into the four tables."""
        return cls(lambda name: records_df.select(KEY, *STORE_TABLES[name]))

    def for_join(self, *dfs: DataFrame) -> list[DataFrame]:
        """Co-partition DataFrames from this store for a join on customer id. Bucketed tables need no repartitioning."""
        return list(dfs) if self.buckets or len(dfs) < 2 else co_partition(dfs, KEY)

    def joined(self, *table_names: str, how: str = "inner") -> DataFrame:
        """Join the named tables (default: all four) on customer id. Ids are unique per table, so there is no key skew."""
        dfs = self.for_join(*(self[name] for name in table_names or STORE_TABLES))
        return reduce(lambda left, right: left.join(right, KEY, how), dfs)

    def labelled(self) -> DataFrame:
        """Return the customers present in all four tables, with their binary churn label."""
        return self.joined().select("*", customer.churn_label())

    def unlabelled(self) -> DataFrame:
        """Return the customers who can be scored, whether or not their churn status is known."""
        return self.joined("customers", "accounts", "services")

    def create_views(self) -> None:
        """Register each of the four tables as a Spark SQL temporary view of the same name."""
        for name in STORE_TABLES:
            self[name].createOrReplaceTempView(name)
