import numpy as np
import pytest

from holdfast.operators.oversampling import ClassSizes, generate_synthetic_rows
from tests.compare import assert_same_rows
from tests.tables import vector_rows


@pytest.mark.parametrize(
    ("labels", "added"),
    [([0, 0, 0, 1], []), ([0, 0, 1, 1], []), ([0, 0, 1, 1, 1, 1], [0, 0])],
)
def test_oversamples_only_minority_class_with_at_least_two_rows(spark, labels, added):
    df = vector_rows(spark, np.arange(len(labels), dtype=float)[:, None], labels)
    assert [
        row.churn_binary
        for row in generate_synthetic_rows(df, ClassSizes.of(df), 1).collect()
    ] == added


def test_splitting_hot_neighbor_keys_does_not_change_results(spark):
    points = np.random.default_rng(0).normal(size=(900, 3))
    points[:150] = 0.5
    df = vector_rows(spark, points, [1] * 200 + [0] * 700)
    class_sizes = ClassSizes.of(df)
    assert_same_rows(
        generate_synthetic_rows(df, class_sizes, 3, lane_rows=20),
        generate_synthetic_rows(df, class_sizes, 3),
    )
