"""For a large store, join partition counts scale with its size and Spark does not coalesce the partitions."""

import pytest

from holdfast import session
from holdfast.catalog import JOBS
from tests.compare import assert_same_rows, run_reference_query


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(session, "JOIN_TASK_BYTES", 1)
    monkeypatch.setattr(session, "MAX_JOIN_TASKS", 23)
    with session.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def test_query_repartitions_large_join_inputs(spark, odd_dir, capsys):
    actual_df = JOBS["churn_by_addon_count"](spark, odd_dir)
    actual_df.explain()
    assert capsys.readouterr().out.count(", 23), REPARTITION_BY_NUM") == 2
    assert_same_rows(actual_df, run_reference_query("churn_by_addon_count", odd_dir))
