"""Tests for physical plan properties that cannot be verified from results on small tables."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from holdfast.catalog import JOBS
from holdfast.functions.columns import constant_array
from holdfast.operators import updates
from holdfast.schema import STORE_TABLES
from holdfast.session import session_settings, repartition_if_small
from holdfast.sources.store import read_store
from holdfast.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def get_physical_plan(df):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with session_settings(spark, settings):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_query_prunes_columns_and_pushes_down_filters(spark, small_dir, plan_of):
    plan = plan_of(JOBS["new_unsupported_churn"](spark, small_dir))
    assert set(re.findall(r"ReadSchema: struct<customer_id:string,(.*)>", plan)) == {
        "churn:string",
        "tenure:int",
        "tech_support:string",
    }
    assert "LessThan(tenure,6)" in plan and "EqualTo(tech_support,No)" in plan


def test_joining_the_store_shuffles_each_table_once(spark, small_dir, plan_of):
    store = read_store(spark, small_dir)
    assert plan_of(store.joined()).count("Exchange") == 4
    assert (
        plan_of(updates.full_outer_join([store[name] for name in STORE_TABLES])).count(
            "Exchange"
        )
        == 5
    )


def test_constant_array_is_folded_to_a_literal(spark, plan_of):
    assert "[a,b]" in plan_of(
        spark.range(2).select(
            constant_array("ab", "string")[F.col("id")].alias("letter")
        )
    )


@pytest.mark.parametrize("name", ["churn_causes_by_contract"])
def test_filters_do_not_recompute_feature_vectors(spark, small_dir, plan_of, name):
    assert not re.search(r"Filter .*forall\(", plan_of(JOBS[name](spark, small_dir)))


@pytest.mark.parametrize("name", ["confusion_matrices"])
def test_all_tree_models_share_one_python_operator(spark, small_dir, plan_of, name):
    assert re.findall(r"\w*Python\w*", plan_of(JOBS[name](spark, small_dir))) == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize("name", ["minority_neighbors", "threshold_tradeoff"])
def test_plan_has_no_cartesian_or_nested_loop_joins(spark, small_dir, plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(JOBS[name](spark, small_dir)))


def test_repartition_if_small_shuffles_only_small_inputs(spark, plan_of):
    small_df, large_df = (
        spark.range(num_rows).select(F.col("id").cast("string"))
        for num_rows in (10, 10**13)
    )
    assert "Exchange" in plan_of(repartition_if_small(small_df, "id"))
    assert "Exchange" not in plan_of(repartition_if_small(large_df, "id"))
