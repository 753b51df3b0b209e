"""Tests for the memory a nearest-neighbor join task uses in addition to its input."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from holdfast.arrays import to_vectors
from holdfast.operators.neighbors import join, task
from holdfast.operators.neighbors.box_tree import BoxTree
from holdfast.operators.neighbors.cell_search import CellSearch
from holdfast.operators.neighbors.routing import Router
from holdfast.plans import preparation
from holdfast.session import materialize, session_settings


def peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_indexing_a_cell_does_not_copy_its_points():
    points = np.random.default_rng(1).normal(size=(60_000, 50))
    assert peak_bytes(lambda: CellSearch(points, 5)) < points.nbytes


def test_distance_ties_do_not_allocate_a_vector_per_pair():
    cell = CellSearch(np.eye(200), 5)
    queries = np.zeros((500, 200))
    assert peak_bytes(lambda: cell.nearest(queries, np.full(500, np.inf))) < 50 * 2**20
    _, point_indices, distances = cell.nearest(queries, np.full(500, np.inf))
    assert (point_indices.tolist(), set(distances)) == (list(range(5)) * 500, {1.0})


def task_batch(side, first_id, vectors):
    ids = np.arange(first_id, first_id + len(vectors), dtype=np.int32)
    columns = {
        "row_id": [f"{row_id:06d}" for row_id in ids],
        "churn_binary": ids % 2,
        "features": to_vectors(vectors),
    }
    return pa.record_batch(
        columns | {"reach": np.full(len(ids), np.inf), "side": np.full(len(ids), side)}
    )


def test_task_yields_results_without_buffering_all_queries(monkeypatch):
    monkeypatch.setattr(task, "HELD_QUERIES", 100)
    points, nearest_ids, pending_counts = (
        np.random.default_rng(2).normal(size=(50, 3)),
        [],
        [],
    )

    def generate_batches():
        yield from (task_batch(0, 0, points[:20]), task_batch(0, 20, points[20:]))
        for first_id in range(0, 1000, 50):
            pending_counts.append(first_id + 50 - len(nearest_ids))
            yield task_batch(1, first_id, points)

    for result_batch in task._nearest_in_region(generate_batches(), 2, 3):
        nearest_ids += [
            int(neighbors[0]["row_id"])
            for neighbors in result_batch["neighbors"].to_pylist()
        ]
    assert (nearest_ids, max(pending_counts)) == (list(range(50)) * 20, 100)


@pytest.fixture
def python_steps(spark, monkeypatch, capsys):
    """Record the number of Python operators in each plan that a multi-region search materializes."""
    counts = []

    def materialize_spy(df):
        df.explain()
        counts.append(
            len(re.findall(r"\w+InArrow|ArrowEvalPython", capsys.readouterr().out))
        )
        return materialize(df)

    monkeypatch.setattr(join, "materialize", materialize_spy)
    with session_settings(spark, {"spark.holdfast.neighbors.region_points": "50"}):
        yield counts


def test_local_search_and_routing_share_one_python_operator(
    spark, small_dir, python_steps
):
    preparation.prepare_training_data(spark, small_dir)
    _, local_search_steps, _ = python_steps
    assert local_search_steps == 1


def test_routing_ranks_regions_with_bounded_memory():
    tree = BoxTree(3)
    points = np.random.default_rng(3).normal(size=(10_000, 3))
    routed_batches = []
    tree.grow(points[:300], 1)
    corners = points[np.argsort(tree.leaf_of(points[:300]))]
    tree.set_boxes(corners, corners)
    result_batches = list(task._nearest_in_region([task_batch(1, 0, points)], 15, 3))
    assert (
        peak_bytes(
            lambda: routed_batches.extend(
                Router(tree, 15, slice(0, 4), 1.5).route(result_batches)
            )
        )
        < 60 * 2**20
    )
    distances = ((points[:, None] - corners) ** 2).sum(axis=2)
    distances[np.arange(len(points)), tree.leaf_of(points)] = np.inf
    assert (
        routed_batches[0]["visits"].to_pylist()
        == distances.argsort(axis=1)[:, :4].tolist()
    )
