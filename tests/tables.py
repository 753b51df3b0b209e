"""Helpers for building input tables and reading job output."""

from __future__ import annotations

import csv
import shutil
from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.schema import (
    ADD_ONS,
    KEY,
    RECORD_COLUMNS,
    ROW_SCHEMA,
    SCHEMAS,
    STORE_TABLES,
)
from holdfast.session import scratch_root, small_frame
from holdfast.sources.versions import current_folder

MODEL_TABLES = ("saved_models", "model_features", "model_trees")
INPUT_TABLES = tuple(name for name in SCHEMAS if name not in MODEL_TABLES)
_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_customer(customer_id: str | None, **overrides) -> dict:
    """Return a complete customer record with default values and any overrides applied."""
    return {
        KEY: customer_id,
        "gender": "Female",
        "senior_citizen": 0,
        "partner": "No",
        "dependents": "No",
        "tenure": 10,
        "contract": "Month-to-month",
        "paperless_billing": "Yes",
        "payment_method": "Mailed check",
        "monthly_charges": 50.0,
        "total_charges": 500.0,
        "phone_service": "Yes",
        "multiple_lines": "No",
        "internet_service": "DSL",
        **dict.fromkeys(ADD_ONS, "No"),
        "churn": "No",
        **overrides,
    }


def csv_line(record: Mapping, columns: Iterable[str] = RECORD_COLUMNS) -> str:
    """Format a record as a CSV line, without quoting or escaping."""
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in columns
    )


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = map(str.split, SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(column, _TYPES[dtype]) for column, dtype in columns])
    )


def write_tables(target_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    target_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), target_dir / f"{name}.parquet")
    return str(target_dir)


def write_customers(target_dir: Path, records: list[dict]) -> str:
    return write_tables(target_dir, dict.fromkeys(STORE_TABLES, records))


def copy_tables(source_dir: str, target_dir: str | Path, names: Iterable[str]) -> str:
    Path(target_dir).mkdir(exist_ok=True)
    for name in names:
        shutil.copyfile(f"{source_dir}/{name}.parquet", f"{target_dir}/{name}.parquet")
    return str(target_dir)


def copy_models(source_dir: str, target_dir: str | Path) -> str:
    return copy_tables(source_dir, target_dir, MODEL_TABLES)


def write_shuffled_store(source_dir: str, target_dir: Path) -> str:
    """Copy the store tables with their rows shuffled and split across several files."""
    for name in STORE_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        (target_dir / f"{name}.parquet").mkdir(parents=True)
        for i, row_indices in enumerate(
            np.array_split(np.random.default_rng(1).permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices), target_dir / f"{name}.parquet" / f"{i}.parquet"
            )
    return str(target_dir)


def vector_rows(
    spark: SparkSession, points: np.ndarray, labels: Iterable[int] | None = None
) -> DataFrame:
    """Build a DataFrame of labeled feature vectors whose row IDs sort in the order of `points`."""
    labels = [i % 2 for i in range(len(points))] if labels is None else labels
    rows = [
        (f"{i:06d}", int(label), point.tolist())
        for i, (label, point) in enumerate(zip(labels, points))
    ]
    return small_frame(spark, rows, ROW_SCHEMA)


def published_path(spark: SparkSession, root: str) -> Path:
    return Path(current_folder(spark, root, "output"))


def scratch_entries(spark: SparkSession) -> set[str]:
    return {
        entry.name
        for entry in Path(scratch_root(spark).removeprefix("file:")).iterdir()
    }


def read_csv_rows(report_dir: Path, name: str) -> list[dict]:
    """Read the rows of a CSV report in part-file order."""
    rows = []
    for part_path in sorted((report_dir / f"{name}.csv").glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
