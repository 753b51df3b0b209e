"""Arithmetic on ``array<double>`` columns of a known width.

Spark interprets the lambdas in ``transform`` and ``aggregate``, which is several times slower than compiled code,
so hot expressions are unrolled into one term per element. They are built as SQL strings because a single parse is
far cheaper than hundreds of Column calls into the JVM. Vectors too wide to compile fall back to higher-order functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import without_codegen, constant_array

MAX_WRITTEN_OUT = 200


def _double_literal(value: float) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def _array_expr(terms: Iterable[str]) -> Column:
    return (
        F.expr(f"array({terms_sql})")
        if (terms_sql := ", ".join(terms))
        else F.array().cast("array<double>")
    )


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree, so the expression stays shallow even with many terms."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def constant_vector(values: Iterable[float]) -> Column:
    """Build a constant ``array<double>`` column."""
    return constant_array(map(float, values), "double")


def _subtract_vector(column: str, origins: Sequence[float]) -> Column:
    return F.zip_with(
        column, constant_vector(origins), lambda value, origin: value - origin
    )


def dot(column: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of a vector column and `weights`."""
    if len(weights) > MAX_WRITTEN_OUT:
        products = F.zip_with(
            column, constant_vector(weights), lambda value, weight: value * weight
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return without_codegen(
        F.expr(
            _balanced_sum_sql(
                [
                    f"{column}[{i}] * {_double_literal(weight)}"
                    for i, weight in enumerate(weights)
                ]
            )
        )
    )


def weighted_differences(
    column: str, origins: Sequence[float], weights: Sequence[float]
) -> Column:
    """Compute (value - origin) * weight element-wise."""
    if len(weights) > MAX_WRITTEN_OUT:
        return F.zip_with(
            _subtract_vector(column, origins),
            constant_vector(weights),
            lambda value, weight: value * weight,
        )
    terms = (
        f"({column}[{i}] - {_double_literal(origins[i])}) * {_double_literal(weight)}"
        for i, weight in enumerate(weights)
    )
    return without_codegen(_array_expr(terms))


def standardized(column: str, means: Sequence[float], stds: Sequence[float]) -> Column:
    """Standardize each element as (value - mean) / std."""
    if len(stds) > MAX_WRITTEN_OUT:
        return F.zip_with(
            _subtract_vector(column, means),
            constant_vector(stds),
            lambda value, std: value / std,
        )
    terms = (
        f"({column}[{i}] - {_double_literal(means[i])}) / {_double_literal(std)}"
        for i, std in enumerate(stds)
    )
    return without_codegen(_array_expr(terms))


def magnitude_keys(column: str, width: int, digits: int) -> Column:
    """Build non-null sort keys that compare elements by absolute value, rounded to `digits` decimal places."""
    if width > MAX_WRITTEN_OUT:
        return F.transform(
            column,
            lambda value: F.coalesce(F.rint(F.abs(value) * 10.0**digits), F.lit(0.0)),
        )
    return without_codegen(
        _array_expr(
            f"coalesce(rint(abs({column}[{i}]) * 1E{digits}), 0D)" for i in range(width)
        )
    )


def mean(column: str, width: int) -> Column:
    """Compute the element-wise mean over a non-empty group."""
    if width > MAX_WRITTEN_OUT:
        return vector_to_array(Summarizer.mean(array_to_vector(F.col(column))))
    return _array_expr(
        f"try_divide(sum({column}[{i}]), count(*))" for i in range(width)
    )


def mean_magnitude(column: str, width: int) -> Column:
    """Compute the element-wise mean absolute value over a non-empty group."""
    if width > MAX_WRITTEN_OUT:
        return vector_to_array(
            Summarizer.mean(
                array_to_vector(F.transform(column, lambda value: F.abs(value)))
            )
        )
    return _array_expr(
        f"try_divide(sum(abs({column}[{i}])), count(*))" for i in range(width)
    )
