import pytest

from holdfast.session import (
    checkpoint,
    map_concurrently,
    materialize,
    release,
    releases_scratch,
)
from tests.tables import scratch_entries


def test_scratch_data_is_released_unless_referenced_by_result(spark):
    initial_entries = scratch_entries(spark)

    @releases_scratch
    def inner():
        materialized_dfs = map_concurrently(
            spark,
            lambda persist_fn: persist_fn(spark.range(3)),
            [materialize, checkpoint] * 2,
        )
        return materialized_dfs[0].union(materialized_dfs[1])

    @releases_scratch
    def outer():
        result_df = inner()
        return len(scratch_entries(spark) - initial_entries), result_df.count()

    assert outer() == (2, 6)
    assert scratch_entries(spark) == initial_entries


def test_failed_function_releases_only_its_own_scratch_data(spark, out_dir):
    spark.range(2).write.parquet(out_dir)
    input_df = spark.read.parquet(out_dir).union(materialize(spark.range(3)))
    initial_entries = scratch_entries(spark)

    @releases_scratch
    def materialize_and_fail():
        materialize(input_df)
        release(input_df)
        raise ZeroDivisionError

    with pytest.raises(ZeroDivisionError):
        materialize_and_fail()
    assert scratch_entries(spark) == initial_entries and input_df.count() == 5
