"""A reader for text tables, and the document column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import table_location


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_location(spark, data_dir, name))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in `fold`, based on the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
