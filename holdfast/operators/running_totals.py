"""Incrementally maintained totals of churn and lost revenue per contract.

Monetary amounts are stored as exact decimals, so rounding errors do not accumulate across updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import customer, numbers
from holdfast.functions.columns import named, stack_rows, sums

ATTRIBUTES = ("contract", "monthly_charges", "churn")
SCHEMA = "contract string, customers bigint, churned bigint, lost_exact decimal(38, 12), lost_oversize double"


def to_signed_records(changes_df: DataFrame) -> DataFrame:
    """Expand each change into its ``before`` record (``sign`` -1) and ``after`` record (``sign`` 1), skipping nulls."""
    signed_df = changes_df.select(
        stack_rows(["sign", "record"], [(-1, F.col("before")), (1, F.col("after"))])
    )
    return signed_df.dropna(subset="record").select("sign", "record.*")


def apply_deltas(totals_df: DataFrame, signed_df: DataFrame) -> DataFrame:
    """Update the totals by adding records with ``sign`` 1 and subtracting records with ``sign`` -1."""
    sign = F.col("sign").cast("bigint")
    lost_revenue = F.when(customer.churned(), sign * F.col("monthly_charges"))
    deltas = {
        "customers": sign,
        "churned": F.when(customer.churned(), sign).otherwise(0),
        "lost_exact": numbers.exact_amount(lost_revenue),
        "lost_oversize": numbers.oversize_amount(lost_revenue),
    }
    combined_df = signed_df.select("contract", *named(deltas)).unionByName(totals_df)
    return (
        combined_df.groupBy("contract")
        .agg(*sums(*deltas))
        .where(F.col("customers") > 0)
    )


def format_totals(totals_df: DataFrame) -> DataFrame:
    """Format the running totals for reporting."""
    lost_revenue = numbers.combine_totals(F.col("lost_exact"), F.col("lost_oversize"))
    return totals_df.select(
        "contract",
        F.col("customers").alias("total_customers"),
        numbers.rounded_percent(F.col("churned"), F.col("customers")).alias(
            "churn_rate_pct"
        ),
        F.round(lost_revenue, 2).alias("lost_monthly_revenue"),
    )
