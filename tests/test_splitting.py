import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.functions.hashing import order_key
from holdfast.operators.hash_order import find_split_boundaries, with_position
from holdfast.operators.splitting import held_out_size
from holdfast.plans import preparation
from tests.compare import assert_same_rows
from tests.tables import write_shuffled_store


def create_labeled_df(spark, num_rows):
    return spark.range(num_rows).select(
        F.col("id").cast("string"), (F.col("id") % 4 == 0).cast("int").alias("label")
    )


def sort_by_hash(ids):
    return sorted(
        ids, key=lambda row_id: hashlib.md5(f"42|{row_id}".encode()).hexdigest()
    )


def test_held_out_size_rounds_twenty_percent_to_nearest_integer():
    assert [held_out_size(size) for size in (0, 1, 2, 3, 7, 8, 1869, 5174)] == [
        0,
        0,
        0,
        1,
        1,
        2,
        374,
        1035,
    ]


@pytest.mark.parametrize("max_collected", [1, 10_000])
def test_split_boundaries_match_exact_ranks(spark, max_collected):
    df = create_labeled_df(spark, 40_000)
    boundaries = find_split_boundaries(
        df,
        order_key("id", 42),
        "label",
        lambda size: [0, 1, size // 3, size],
        max_collected,
    )
    rows = df.select("id", "label", boundaries.passed(range(4))).collect()
    for label in (0, 1):
        split_by_id = {
            row_id: split for row_id, row_label, split in rows if row_label == label
        }
        one_third = len(split_by_id) // 3
        assert [split_by_id[row_id] for row_id in sort_by_hash(split_by_id)] == [1] + [
            2
        ] * (one_third - 1) + [3] * (len(split_by_id) - one_third)


def test_positions_follow_the_hash_order_without_gaps(spark):
    rows = (
        with_position(create_labeled_df(spark, 5000), order_key("id", 42))
        .select("position", "id")
        .collect()
    )
    assert sorted(rows) == list(enumerate(sort_by_hash(map(str, range(5000)))))


def test_folds_are_stratified_and_independent_of_row_order(spark, odd_dir, tmp_path):
    folds_df = preparation.stratified_folds(spark, odd_dir)
    assert_same_rows(
        folds_df,
        preparation.stratified_folds(spark, write_shuffled_store(odd_dir, tmp_path)),
    )
    train_df = preparation.stratified_split(spark, odd_dir).where("subset = 'train'")
    assert_same_rows(folds_df.drop("fold"), train_df.drop("subset"))
    counts = Counter((row.churn_binary, row.fold) for row in folds_df.collect())
    for label in (0, 1):
        sizes = [counts.pop((label, fold)) for fold in range(3)]
        assert max(sizes) - min(sizes) <= 1
    assert not counts
