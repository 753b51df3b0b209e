import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators import monitoring, profile

EXACT_REACH_SQL = """
    SELECT CASE WHEN grouping(day) = 1 THEN 'all' ELSE coalesce(day, 'unknown') END AS period,
        count(DISTINCT request_id) AS request_count, count(DISTINCT customer_id) AS customer_estimate
    FROM (SELECT *, make_timestamp(epoch_us(requested_at))::DATE::VARCHAR AS day FROM score_requests)
    GROUP BY ROLLUP (day)
"""


def assert_within_rank_tolerance(row, sorted_values):
    min_rank = np.searchsorted(sorted_values, row.quantile_value) + 1
    max_rank = np.searchsorted(sorted_values, row.quantile_value, "right")
    target_rank = len(sorted_values) * row.percentile / 100
    tolerance = 0.001 * len(sorted_values) + 1
    assert row.value_count == len(sorted_values)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_quantiles_stay_within_tolerance_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(600_000).select(
        F.greatest("id", F.lit(200_000)).alias("x"), F.lit(0).alias("group")
    )
    for row in profile.quantiles(df, ["x"], "group").collect():
        assert_within_rank_tolerance(row, np.maximum(np.arange(600_000), 200_000))


def test_daily_usage_counts_returning_customers_once_overall(spark):
    requests_df = spark.range(400_000).selectExpr(
        "id AS request_id",
        "timestamp_seconds(id div 200000 * 86400) AS requested_at",
        "string(id % 250000) AS customer_id",
    )
    estimates = {
        row.period: row.customer_estimate
        for row in monitoring.compute_daily_usage(requests_df).collect()
    }
    assert estimates == pytest.approx(
        {"1970-01-01": 200_000, "1970-01-02": 200_000, "all": 250_000}, rel=0.03
    )
