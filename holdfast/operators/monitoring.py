"""Request log monitoring: risk level changes, feature drift and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import risk, vectors
from holdfast.functions.times import utc_date
from holdfast.operators import features, requests
from holdfast.operators.keys import with_previous
from holdfast.operators.scaling import Scaler
from holdfast.schema import KEY
from holdfast.session import materialize, small_frame

# A sketch keeps the 2 ** 14 smallest hashes: exact up to that many customers, and within about 1% beyond.
SKETCH_BITS = 14


def find_risk_level_changes(risk_levels: DataFrame) -> DataFrame:
    """Return the requests whose ``risk_level`` differs from that of the customer's previous request."""
    return (
        with_previous(
            materialize(risk_levels),
            KEY,
            ["requested_at", "request_id"],
            ["request_id", "risk_level"],
        )
        .where(F.col("risk_level") != F.col("previous.risk_level"))
        .select(
            "request_id",
            KEY,
            "requested_at",
            F.col("previous.request_id").alias("previous_request_id"),
            F.col("previous.risk_level").alias("previous_level"),
            "risk_level",
        )
    )


def compute_daily_drift(valid_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute feature means of valid requests per UTC day and their shift from the scaler's, in standard deviations."""
    day = utc_date("requested_at").alias("request_day")
    position = F.col("position")
    shift = (
        F.col("mean_value") - vectors.constant_vector(scaler.means)[position]
    ) / vectors.constant_vector(scaler.stds)[position]
    feature = risk.feature_name(scaler.names, position)
    return (
        requests.once_each(
            requests.derive(valid_df).select(
                "request_id", day, features.encode(scaler.names)
            )
        )
        .groupBy("request_day")
        .agg(
            F.count("*").alias("request_count"),
            vectors.mean("features", scaler.width).alias("means"),
        )
        .select("*", F.posexplode("means").alias("position", "mean_value"))
        .select(
            "request_day",
            feature.alias("feature"),
            "request_count",
            "mean_value",
            shift.alias("mean_shift"),
        )
    )


def compute_daily_usage(log_df: DataFrame) -> DataFrame:
    """Compute exact request counts and approximate distinct customer counts, per UTC day and for 'all' days.

    The total merges the daily sketches, so the customer id is never used as a shuffle key.
    """
    id_hash = F.when(F.col(KEY).isNotNull(), F.xxhash64(KEY))
    periods = F.array(
        F.coalesce(F.col("day").cast("string"), F.lit("unknown")), F.lit("all")
    )
    empty_total = small_frame(
        log_df.sparkSession, [("all", 0)], "period string, request_count bigint"
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    return (
        requests.once_each(
            log_df.select(
                "request_id",
                utc_date("requested_at").alias("day"),
                id_hash.alias("customer"),
            )
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("request_count"),
            F.theta_sketch_agg("customer", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("period", F.explode(periods))
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("request_count").alias("request_count"),
            estimate.alias("customer_estimate"),
        )
    )
