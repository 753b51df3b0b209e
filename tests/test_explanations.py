import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from holdfast.models import attribution
from holdfast.sources.model_files import load_models
from tests import brute_force
from tests.tables import copy_models, vector_rows


def random_nodes(rng, feature_names, max_depth):
    """Generate an unbalanced tree in the saved-model format, with features repeated along its paths."""
    nodes = []

    def build_subtree(remaining_depth, cover):
        node_index = len(nodes)
        nodes.append({"feature": None, "cover": cover})
        if (
            remaining_depth
            and cover > 1
            and (remaining_depth == max_depth or rng.random() < 0.8)
        ):
            left_cover = int(rng.integers(1, cover))
            split = {
                "feature": str(rng.choice(feature_names)),
                "threshold": float(rng.integers(-1, 2)),
            }
            nodes[node_index] |= split | {
                "left_node": build_subtree(remaining_depth - 1, left_cover),
                "right_node": build_subtree(remaining_depth - 1, cover - left_cover),
            }
        else:
            nodes[node_index]["leaf_value"] = float(rng.random())
        return node_index

    build_subtree(max_depth, 1_000_000)
    return nodes


@pytest.fixture(scope="module")
def random_forest(spark, small_dir, tmp_path_factory):
    """Return saved trees, their model bundle, and points whose values often equal a split threshold."""
    rng = np.random.default_rng(4)
    model_dir = copy_models(small_dir, tmp_path_factory.mktemp("trees"))
    feature_names = load_models(spark, small_dir).scaler.names
    trees = [random_nodes(rng, feature_names[:6], depth) for depth in (0, 1, 4, 10)]
    rows = [
        {"tree_id": i, "model_name": "forest", "nodes": nodes}
        for i, nodes in enumerate(trees)
    ]
    trees_table = pq.read_table(f"{model_dir}/model_trees.parquet")
    pq.write_table(
        trees_table.from_pylist(rows, trees_table.schema),
        f"{model_dir}/model_trees.parquet",
    )
    return (
        trees,
        load_models(spark, model_dir, ["forest"]),
        rng.integers(-1, 3, (12, len(feature_names))).astype(float),
    )


def explain(spark, model, points):
    df = vector_rows(spark, points).coalesce(1)
    rows = sorted(df.select("row_id", model.output(), model.contributions()).collect())
    return np.array([row[1] for row in rows]), np.array([row[2] for row in rows])


@pytest.mark.parametrize("block_rows", [1000, 5])
def test_tree_contributions_match_shapley_values(
    spark, random_forest, monkeypatch, block_rows
):
    monkeypatch.setattr(attribution, "BLOCK_VALUES", 0)
    monkeypatch.setattr(attribution, "MIN_BLOCK_ROWS", block_rows)
    trees, bundle, points = random_forest
    model = bundle.models["forest"]
    feature_names = bundle.scaler.names
    assert model.base_value() == pytest.approx(
        np.mean([brute_force.tree_expected_value(nodes, {}, set()) for nodes in trees])
    )
    for point, output, contributions in zip(points, *explain(spark, model, points)):
        row = dict(zip(feature_names, point))
        shapley_values = [brute_force.shapley_values(nodes, row) for nodes in trees]
        assert output == pytest.approx(
            np.mean(
                [
                    brute_force.tree_expected_value(nodes, row, set(feature_names))
                    for nodes in trees
                ]
            )
        )
        expected = [
            np.mean([tree_values.get(name, 0) for tree_values in shapley_values])
            for name in feature_names
        ]
        np.testing.assert_allclose(contributions, expected, atol=1e-12)


def test_contributions_are_additive_for_duplicate_and_non_finite_rows(
    spark, random_forest
):
    _, bundle, points = random_forest
    model = bundle.models["forest"]
    non_finite_points = np.outer([np.inf, -np.inf, np.nan], np.ones(points.shape[1]))
    outputs, contributions = explain(
        spark, model, np.vstack([points, points, non_finite_points])
    )
    np.testing.assert_allclose(model.base_value() + contributions.sum(axis=1), outputs)
    np.testing.assert_array_equal(contributions[:12], contributions[12:24])
    assert not contributions[:, 6:].any()


@pytest.fixture(scope="module")
def scaler(spark, odd_dir):
    return load_models(spark, odd_dir).scaler
