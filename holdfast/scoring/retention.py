"""Retention reports built from model scores: call lists, risk drivers and revenue at risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import customer, risk
from holdfast.functions.numbers import (
    rounded_sort_key,
    money_sum,
    zero_if_null,
    percent,
)
from holdfast.functions.risk import PROBABILITY_COLUMN
from holdfast.models.learning import LocalModel, predict_probabilities
from holdfast.operators.requests import UNASKED_FIELDS
from holdfast.operators.scaling import Scaler
from holdfast.schema import KEY
from holdfast.scoring.customers import customer_vectors
from holdfast.scoring.explanations import with_strongest

CALLS_PER_CONTRACT = 100
LOSS_DIGITS = 6


def filter_active_customers(df: DataFrame, churn_status_df: DataFrame) -> DataFrame:
    """Exclude customers who are known to have churned."""
    return df.join(churn_status_df.where(customer.churned()), KEY, "left_anti")


def revenue_at_risk(scored_df: DataFrame) -> DataFrame:
    """Compute expected churners and expected monthly revenue loss per contract type and risk level."""
    charges = F.col("monthly_charges")
    return scored_df.groupBy("contract", risk.risk_level().alias("risk_level")).agg(
        F.count("*").alias("customer_count"),
        F.sum(PROBABILITY_COLUMN).alias("expected_churners"),
        money_sum(charges).alias("monthly_revenue"),
        zero_if_null(F.sum(F.col(PROBABILITY_COLUMN) * charges)).alias(
            "expected_monthly_loss"
        ),
    )


def call_list(
    vectors_df: DataFrame,
    model: LocalModel,
    feature_names: Sequence[str],
    background: Sequence[float],
    reason_count: int = risk.REASON_COUNT,
    calls_per_contract: int = CALLS_PER_CONTRACT,
) -> DataFrame:
    """Return the top customers by expected loss per contract type, computing explanations only for those rows.

    Spark applies the rank limit in each task before the shuffle, so the most common contract type does not cause skew.
    """
    billed_df = vectors_df.dropna(subset="monthly_charges")
    loss_window = Window.partitionBy("contract").orderBy(
        rounded_sort_key(F.col("loss"), LOSS_DIGITS).desc(), KEY
    )
    top_customers_df = (
        predict_probabilities(
            billed_df,
            {model.name: model},
            KEY,
            "contract",
            "monthly_charges",
            "features",
        )
        .withColumn("loss", F.col(PROBABILITY_COLUMN) * F.col("monthly_charges"))
        .withColumn("call_rank", F.row_number().over(loss_window))
        .where(F.col("call_rank") <= calls_per_contract)
        .withColumn("contributions", model.contributions(background))
    )
    return with_strongest(top_customers_df, len(feature_names), reason_count).select(
        "contract",
        "call_rank",
        KEY,
        F.col("loss").alias("expected_monthly_loss"),
        risk.risk_level().alias("risk_level"),
        risk.format_percent().alias("probability_text"),
        F.transform(
            "strongest", lambda entry: risk.format_customer_reason(feature_names, entry)
        ).alias("top_reasons"),
    )


def count_top_risk_drivers(
    vectors_df: DataFrame,
    model: LocalModel,
    feature_names: Sequence[str],
    background: Sequence[float],
) -> DataFrame:
    """Count how often each feature is the top contributor to a high-risk customer's score, per contract type."""
    sort_keys = F.col("compared")
    customer_count = F.col("customer_count")
    return (
        predict_probabilities(vectors_df, {model.name: model}, "contract", "features")
        .where(F.col(PROBABILITY_COLUMN) >= risk.HIGH_RISK_THRESHOLD)
        .withColumn("contributions", model.contributions(background))
        .withColumn(
            "compared",
            F.transform(
                "contributions",
                lambda value: rounded_sort_key(value, risk.COMPARISON_DIGITS),
            ),
        )
        .withColumn(
            "position",
            F.array_position(sort_keys, F.array_max(sort_keys)).cast("int") - 1,
        )
        .groupBy("contract", "position")
        .agg(
            F.count("*").alias("customer_count"),
            F.avg(F.get("contributions", "position")).alias("mean_contribution"),
        )
        .select(
            "contract",
            risk.feature_name(feature_names, F.col("position")).alias("feature"),
            customer_count,
            percent(
                customer_count,
                F.sum(customer_count).over(Window.partitionBy("contract")),
            ).alias("share_pct"),
            "mean_contribution",
        )
    )


def measure_form_skew(
    customers_df: DataFrame, model: LocalModel, scaler: Scaler
) -> DataFrame:
    """Measure how scores shift when attributes missing from the agents' form are set to null."""
    form_fields = [
        name for name in customers_df.columns if name not in (KEY, *UNASKED_FIELDS)
    ]
    full_scores_df = customer_vectors(customers_df, scaler, *form_fields).withColumn(
        "full", model.probability()
    )
    form_input_df = full_scores_df.withColumns(
        dict.fromkeys(UNASKED_FIELDS, F.lit(None).cast("string"))
    )
    shift = F.col(PROBABILITY_COLUMN) - F.col("full")
    return (
        predict_probabilities(
            customer_vectors(form_input_df, scaler, "full"), {model.name: model}, "full"
        )
        .groupBy(
            risk.risk_level("full").alias("full_level"),
            risk.risk_level().alias("form_level"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            F.avg(shift).alias("mean_shift"),
            F.max(F.abs(shift)).alias("max_abs_shift"),
        )
    )
