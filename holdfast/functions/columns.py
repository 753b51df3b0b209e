"""Small helpers for composing column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sums(*col_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in col_names]


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array column that is a single literal in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(operator.add, map(flag, conditions))


def stack_rows(col_names: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Build a generator that expands each input row into `rows`. Non-Column values are treated as literals."""
    rows = list(rows)
    return F.stack(
        F.lit(len(rows)), *(F.lit(value) for row in rows for value in row)
    ).alias(*col_names)


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating an expensive `expr` once no matter how often `func` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def without_codegen(expr: Column) -> Column:
    """Exclude an expression with hundreds of terms from whole-stage code generation.

    Whole-stage codegen would emit a single method too large for the JVM to compile, which runs several times slower.
    A projection containing a lambda, even this no-op one, is generated separately and split into small methods.
    """
    return F.when(F.expr("forall(array(), _ -> true)"), expr)


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expressions into the predicate. It does not
    do this for generator output.
    """
    return F.explode(F.array(expr))


def posexplode_non_empty(array_col: str) -> Column:
    """Explode an expensive array column into (position, element) rows. The arrays must be non-empty.

    With a plain ``posexplode``, Spark adds a filter for empty arrays, which evaluates every array a second time.
    """
    return F.posexplode_outer(array_col)
