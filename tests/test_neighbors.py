import numpy as np
import pytest

from holdfast.operators.neighbors import (
    APPROXIMATE,
    Limits,
    nearest_neighbors,
    nearest_others,
)
from holdfast.operators.neighbors import regions as space
from holdfast.session import session_settings
from tests import brute_force
from tests.tables import vector_rows

LIMITS = {
    "one cell": Limits(),
    "many regions": Limits(region_points=100, task_queries=60),
    "provinces": Limits(region_points=200, sample_bytes=1),
}


@pytest.fixture(params=["odd_dir", "medium_dir", "medium_dir in many regions"])
def data_dir(spark, request):
    settings = (
        {"spark.holdfast.neighbors.region_points": "100"}
        if "regions" in request.param
        else {}
    )
    with session_settings(spark, settings):
        yield request.getfixturevalue(request.param.split()[0])


def make_edge_case_points(num_points, seed):
    """Generate clusters, grid points with tied distances and extreme outliers. A third of the points are identical."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(num_points, 5)) + 6 * rng.integers(0, 2, (num_points, 5))
    points[::4] = rng.integers(0, 3, points[::4].shape)
    points[::3] = 1.0
    points[1:3] *= 1e4
    return points


def to_neighbor_lists(df):
    return [
        [
            (neighbor.squared_distance, int(neighbor.row_id))
            for neighbor in row.neighbors
        ]
        for row in sorted(df.collect())
    ]


def assert_neighbor_lists_close(actual, expected):
    assert [[row_id for _, row_id in neighbors] for neighbors in actual] == [
        [row_id for _, row_id in neighbors] for neighbors in expected
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-12, atol=1e-6)


@pytest.mark.parametrize("limits", LIMITS.values(), ids=LIMITS)
def test_nearest_neighbors_matches_brute_force(spark, limits):
    queries = make_edge_case_points(200, 1)
    points = make_edge_case_points(700, 2)
    neighbors_df = nearest_neighbors(
        vector_rows(spark, queries), vector_rows(spark, points), 15, 5, limits=limits
    )
    assert_neighbor_lists_close(
        to_neighbor_lists(neighbors_df), brute_force.nearest(queries, points, 15)
    )


@pytest.mark.parametrize("limits", LIMITS.values(), ids=LIMITS)
def test_nearest_others_excludes_self_but_includes_duplicates(spark, limits):
    points = make_edge_case_points(500, 3)
    neighbors_df = nearest_others(vector_rows(spark, points), 5, 5, limits=limits)
    assert_neighbor_lists_close(
        to_neighbor_lists(neighbors_df),
        brute_force.nearest(points, points, 5, skip_self=True),
    )


def test_region_is_split_again_when_sample_underestimates_its_size(spark, monkeypatch):
    monkeypatch.setattr(space, "SAMPLE_ROWS_PER_REGION", 4)
    regions = space.partition_space(
        vector_rows(spark, np.random.default_rng(1).normal(size=(4000, 3))), 4000, 3, 20
    )
    assert (
        regions.sizes.sum() == 4000
        and regions.sizes.max() <= space.OVERSIZE_FACTOR * 20
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_points_when_fewer_than_k(spark, count):
    queries = make_edge_case_points(4, 4)
    points = make_edge_case_points(count, 5)
    neighbors_df = nearest_neighbors(
        vector_rows(spark, queries), vector_rows(spark, points), 15, 5
    )
    assert_neighbor_lists_close(
        to_neighbor_lists(neighbors_df), brute_force.nearest(queries, points, 15)
    )


@pytest.mark.parametrize("recall", [APPROXIMATE, 0.5])
def test_approximate_join_meets_target_recall_on_high_dimensional_data(spark, recall):
    points = np.random.default_rng(6).normal(size=(1500, 20))
    df = vector_rows(spark, points)
    limits = Limits(region_points=100)
    actual = to_neighbor_lists(nearest_others(df, 5, 20, recall, limits))
    exact_kth_distances = np.array(
        brute_force.nearest(points, points, 5, skip_self=True)
    )[:, -1:, 0]
    assert recall <= np.mean(np.array(actual)[:, :, 0] <= exact_kth_distances) < 1
    assert actual == to_neighbor_lists(
        nearest_others(df.repartition(3), 5, 20, recall, limits)
    )
