"""Helpers for comparing results with each other and with their reference SQL queries."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from functools import cache
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.definitions import build_query
from holdfast.schema import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(job_name: str, data_dir: str) -> pa.Table:
    return run_sql(build_query(job_name), data_dir)


class Subset(NamedTuple):
    ids: np.ndarray
    points: np.ndarray
    labels: np.ndarray


@cache
def standardized_sets(data_dir: str) -> tuple[Subset, Subset]:
    """Return the training and test sets from the reference SQL query, sorted by customer id."""
    pdf = (
        run_reference_query("standardize_features", data_dir)
        .to_pandas()
        .sort_values("customer_id")
    )
    splits = (pdf[pdf.subset == name] for name in ("train", "test"))
    return tuple(
        Subset(
            split.customer_id.to_numpy(),
            np.stack(split.features),
            split.churn_binary.to_numpy(),
        )
        for split in splits
    )


def _sort_key(value):
    if isinstance(value, list):
        return (2, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _rows(table: pa.Table) -> list[list]:
    rows = [
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def _values_match(first, second) -> bool:
    if isinstance(first, list) and isinstance(second, list):
        return len(first) == len(second) and all(map(_values_match, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return type(first) is type(second) and first == second


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
