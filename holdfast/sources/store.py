"""Read and write the customer store.

Nearly every job joins the store's tables on the customer ID. Bucketing the store by that join key costs one shuffle
at write time and avoids it in later joins.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.store import Store
from holdfast.schema import KEY, SCHEMAS, STORE_TABLES
from holdfast.session import map_concurrently
from holdfast.sources import files
from holdfast.sources.tables import read_table, write_table
from holdfast.sources.versions import table_folder

_BUCKET_MARKER = "_buckets-"


def _load_via_catalog(
    spark: SparkSession, register_table: Callable[[str], object]
) -> DataFrame:
    """Load data via a temporary external table, as bucketing requires the catalog. Dropping it keeps the files."""
    temp_table = f"holdfast_{uuid.uuid4().hex}"
    try:
        register_table(temp_table)
        return spark.table(temp_table).alias("stored")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def _read_buckets(
    spark: SparkSession, folder: str, name: str, num_buckets: int
) -> DataFrame:
    location = (
        files.qualify_path(spark, f"{folder}/{name}.parquet")
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    clauses = f"USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
    return _load_via_catalog(
        spark,
        lambda table: spark.sql(f"CREATE TABLE {table} ({SCHEMAS[name]}) {clauses}"),
    )


def _write_buckets(
    df: DataFrame, folder: str, name: str, num_buckets: int
) -> DataFrame:
    spark = df.sparkSession
    # Use one task per bucket so that each bucket is written as a single file.
    writer = (
        df.repartition(num_buckets, KEY).write.bucketBy(num_buckets, KEY).sortBy(KEY)
    )
    path = files.qualify_path(spark, f"{folder}/{name}.parquet")
    return _load_via_catalog(
        spark, lambda table: writer.saveAsTable(table, "parquet", path=path)
    )


def read_store(spark: SparkSession, root: str) -> Store:
    """Open a published store, or an unversioned folder containing the four tables."""
    folder = table_folder(spark, root)
    if marker := next(iter(files.list_markers(spark, folder, _BUCKET_MARKER)), None):
        num_buckets = int(marker.removeprefix(_BUCKET_MARKER))
        return Store(
            lambda name: _read_buckets(spark, folder, name, num_buckets), num_buckets
        )
    return Store(lambda name: read_table(spark, folder, name))


def write_store(store: Store, folder: str, num_buckets: int | None = None) -> Store:
    """Write the four tables, optionally bucketed, to the version folder being published, and return them."""
    spark = store["customers"].sparkSession

    def write(name: str) -> DataFrame:
        return (
            _write_buckets(store[name], folder, name, num_buckets)
            if num_buckets
            else write_table(store[name], folder, name)
        )

    written_tables = dict(
        zip(STORE_TABLES, map_concurrently(spark, write, STORE_TABLES))
    )
    if num_buckets:
        files.create_marker(spark, folder, f"{_BUCKET_MARKER}{num_buckets}")
    return Store(written_tables.__getitem__, num_buckets)
