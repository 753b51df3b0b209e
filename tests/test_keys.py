import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.operators.keys import get_latest_per_key, with_previous, with_rank
from holdfast.operators.skew import salted_join
from holdfast.session import session_settings, small_frame
from tests.compare import assert_same_rows

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def skewed_facts(spark):
    rng = random.Random(5)
    keys = (
        ["hot"] * 3000 + [None] * 1500 + [f"k{rng.randrange(300)}" for _ in range(1500)]
    )
    rows = [(i, key, rng.randrange(50)) for i, key in enumerate(keys)]
    return small_frame(spark, rows, "id int, key string, time int")


def test_get_latest_per_key_treats_null_time_as_oldest_and_preserves_null_values(spark):
    rows = [
        ("a", None, 9, "undated"),
        ("a", 1, 2, None),
        ("a", 1, 1, "tie"),
        ("b", None, 1, "x"),
        ("b", None, 2, "y"),
    ]
    latest_df = get_latest_per_key(
        small_frame(spark, rows, "key string, time int, id int, v string"),
        ["key"],
        ["time", "id"],
    )
    assert sorted(latest_df.collect()) == [("a", 1, 2, None), ("b", None, 2, "y")]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_splits_hot_keys(spark, how):
    facts_df = skewed_facts(spark)
    lookup_df = small_frame(
        spark,
        [("hot", -1), *((f"k{i}", i) for i in range(200))],
        "key string, value int",
    )
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = salted_join(facts_df, lookup_df, ["key"], "id", how)
        assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 1500
        )


def test_with_previous_matches_lag_when_key_spans_partitions(spark):
    facts_df = skewed_facts(spark)
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        actual_df = with_previous(facts_df, "key", ["time", "id"], ["id"]).select(
            "id", F.col("previous.id").alias("before")
        )
        previous_id = F.lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
        assert_same_rows(actual_df, facts_df.select("id", previous_id.alias("before")))


def test_with_rank_matches_row_number_when_key_spans_partitions(spark):
    facts_df = skewed_facts(spark).dropna()
    key_window = Window.partitionBy("key")
    rank = (F.row_number().over(key_window.orderBy("time", "id")) - 1).cast("long")
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        expected_df = facts_df.withColumns(
            {"rank": rank, "key_rows": F.count("*").over(key_window)}
        )
        assert_same_rows(with_rank(facts_df, "key", ["time", "id"]), expected_df)
