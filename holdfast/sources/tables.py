"""Read and write CSV reports and Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.errors import MissingInputError
from holdfast.schema import SCHEMAS
from holdfast.session import checkpoint
from holdfast.sources.files import exists


def _missing_table_error(name: str, folder: str) -> MissingInputError:
    return MissingInputError(
        f"Table '{name}' is missing: expected {folder}/{name}.parquet."
    )


def table_location(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path, raising `MissingInputError` if it does not exist."""
    if not exists(spark, f"{folder}/{name}.parquet"):
        raise _missing_table_error(name, folder)
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    try:
        return spark.read.schema(schema or SCHEMAS[name]).parquet(
            f"{folder}/{name}.parquet"
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise _missing_table_error(name, folder) from None
        raise


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    table_location(spark, folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Use a glob pattern so that the path can match either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def coalesce_to_one_file(small_df: DataFrame) -> DataFrame:
    """Coalesce a `small_frame`, such as a feature list, to one partition to avoid writing one file per core."""
    return small_df.coalesce(1)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``<folder>/<name>.parquet`` and return the written table."""
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write ``<folder>/<name>.csv`` with a header and RFC 4180 quoting, preserving whitespace."""
    df.write.csv(
        f"{folder}/{name}.csv",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read a CSV written by `write_csv`, matching columns to the schema by position."""
    return spark.read.csv(
        f"{folder}/{name}.csv",
        schema,
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
    )


def write_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Checkpoint a report, write it as CSV preserving row order, and return it for reuse."""
    report_df = checkpoint(df)
    write_csv(report_df, folder, name)
    return report_df


def fingerprint(spark: SparkSession, location: str) -> str:
    """Fingerprint the files at or below `location` by path, size and modification time, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return str(
        tuple(
            files_df.agg(
                F.count("*"),
                F.bit_xor(F.xxhash64("path", "length", "modificationTime")),
            ).first()
        )
    )
