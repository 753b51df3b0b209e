"""Column profiles: data quality, histograms, correlations and quantiles."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import stack_rows
from holdfast.functions.numbers import zero_if_null, safe_divide
from holdfast.schema import ATTRIBUTES, KEY
from holdfast.session import small_frame

HISTOGRAM_BINS = 30
PERCENTILES = (1, 25, 50, 75, 99)
# The sketch's relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def unpivot_columns(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot `columns` into non-null (column_name, value) rows, so that all columns can be profiled in one pass."""
    return df.unpivot(list(id_cols), list(columns), "column_name", "value").where(
        F.col("value").isNotNull()
    )


def quality_report(customers: DataFrame) -> DataFrame:
    """Count duplicate ids, zero-tenure customers and nulls per attribute, omitting attributes without nulls."""
    total = F.count("*")
    checks = {("missing", name): total - F.count(name) for name in ATTRIBUTES}
    checks["zero_tenure", "tenure"] = F.count_if(F.col("tenure") == 0)
    # Null counts as one distinct id. It is handled separately, as using the raw id preserves a join's partitioning.
    checks["duplicate_ids", KEY] = (
        total - F.count_distinct(KEY) - F.least(total - F.count(KEY), F.lit(1))
    )
    counts = F.col("counts")
    report_rows = [(check, name, counts[i]) for i, (check, name) in enumerate(checks)]
    return (
        customers.agg(F.array(*checks.values()).alias("counts"))
        .select(stack_rows(["check_name", "column_name", "row_count"], report_rows))
        .where((F.col("check_name") != "missing") | (F.col("row_count") > 0))
    )


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms, including empty bins. Lower bin edges are inclusive. Reads `df` twice."""
    values = unpivot_columns(df, columns).withColumn(
        "value", F.col("value").cast("double")
    )
    # One row per column.
    ranges = values.groupBy("column_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    raw_bin_no = zero_if_null(
        F.floor(safe_divide(bins * (F.col("value") - low), span) + 1e-9)
    )
    return (
        values.join(F.broadcast(ranges), "column_name")
        .groupBy(
            *ranges.columns,
            F.least(raw_bin_no, F.lit(bins - 1)).cast("int").alias("bin_no"),
        )
        .count()
        .groupBy(*ranges.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "count_by_bin"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            "column_name",
            bin_no,
            (low + bin_no * span / bins).alias("lower_edge"),
            (low + (bin_no + 1) * span / bins).alias("upper_edge"),
            zero_if_null(F.col("count_by_bin")[bin_no]).alias("customer_count"),
        )
    )


def clamp_correlation(correlation: Column) -> Column:
    """Clamp to [-1, 1], as floating-point error can push a perfect correlation just outside that range."""
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full Pearson correlation matrix in long format. Each pair uses rows where both values are non-null.

    A correlation is null if either column is constant in those rows.
    """
    pairs = list(enumerate(combinations_with_replacement(columns, 2)))
    values = {name: F.col(name).cast("double") for name in columns}
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.when(
        has_variance,
        safe_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")),
    )
    pair_stats = (
        df.select(
            stack_rows(
                ["pair_no", "x", "y"],
                ((pair_no, values[a], values[b]) for pair_no, (a, b) in pairs),
            )
        )
        .dropna()
        .groupBy("pair_no")
        .agg(F.count("*").alias("pair_count"), pearson.alias("pearson"))
    )
    cells = [
        (*cell, pair_no)
        for pair_no, (a, b) in pairs
        for cell in dict.fromkeys([(a, b), (b, a)])
    ]
    on_diagonal = F.col("column_a") == F.col("column_b")
    return (
        small_frame(
            df.sparkSession, cells, "column_a string, column_b string, pair_no int"
        )
        .join(pair_stats, "pair_no", "left")
        .select(
            "column_a",
            "column_b",
            zero_if_null(F.col("pair_count")).alias("pair_count"),
            F.when(on_diagonal, F.signum("pearson"))
            .otherwise(clamp_correlation(F.col("pearson")))
            .alias("correlation"),
        )
    )


def correlations_with(matrix: DataFrame, target: str) -> DataFrame:
    """Return each column's correlation with `target` from a `correlations` matrix, highest first."""
    target_df = matrix.where(F.col("column_b") == target).select(
        F.col("column_a").alias("column_name"), "correlation"
    )
    return target_df.orderBy(F.desc("correlation"), "column_name")


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: str,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles per column and group from mergeable sketches. Values are not interpolated."""
    estimates = F.approx_percentile(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        unpivot_columns(df, columns, by)
        .groupBy("column_name", by)
        .agg(
            F.count("*").alias("value_count"),
            estimates.cast("array<double>").alias("found"),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("no", "percentile"))
        .select(
            "column_name",
            by,
            "percentile",
            "value_count",
            F.get("found", "no").alias("quantile_value"),
        )
    )
