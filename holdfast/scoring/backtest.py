"""Backtest churn risk rankings against subsequently observed churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import money_sum, safe_divide
from holdfast.functions.risk import PROBABILITY_COLUMN
from holdfast.operators.keys import with_rank
from holdfast.operators.metrics import SCORE_DIGITS
from holdfast.schema import KEY, LABEL
from holdfast.session import materialize

DECILES = 10


def compute_gains_by_decile(scored_df: DataFrame) -> DataFrame:
    """Compute churner count, lost revenue, cumulative gain and lift per model and decile, highest risk first.

    `scored_df` has model_name, customer_id, churn_probability, monthly_charges and the churn_binary observed later.
    Scores are compared at six decimal places, with ties broken by ascending customer ID.
    """
    negated_score = (-F.round(PROBABILITY_COLUMN, SCORE_DIGITS)).alias("safety")
    ranking_input_df = materialize(
        scored_df.select("model_name", negated_score, KEY, LABEL, "monthly_charges")
    )
    decile = (
        F.call_function("div", F.col("rank") * DECILES, F.col("key_rows")).cast("int")
        + 1
    )
    churned = F.col(LABEL) == 1
    customers = F.col("customer_count")
    churners = F.col("leaver_count")
    model_window = Window.partitionBy("model_name")
    total_churners = F.sum(churners).over(model_window)
    total_customers = F.sum(customers).over(model_window)
    return (
        with_rank(ranking_input_df, "model_name", ["safety", KEY])
        .groupBy("model_name", decile.alias("decile"))
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(churned).alias("leaver_count"),
            F.round(money_sum(F.when(churned, F.col("monthly_charges"))), 2).alias(
                "lost_monthly_revenue"
            ),
        )
        .withColumn(
            "reached_share",
            safe_divide(
                F.sum(churners).over(model_window.orderBy("decile")), total_churners
            ),
        )
        .withColumn(
            "lift", safe_divide(churners / customers, total_churners / total_customers)
        )
    )
