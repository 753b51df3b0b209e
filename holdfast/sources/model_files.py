"""Save and load models as plain Parquet tables, along with their scaler and feature list.

``saved_models`` lists the models, ``model_features`` has one row per feature, and ``model_trees`` one row per tree.
A nearest-neighbour model stores its training rows in ``model_points``. The size of the other tables depends on the
hyperparameters rather than the number of customers, so they are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.arrays import to_list_array
from holdfast.errors import MissingInputError
from holdfast.models.bundle import ModelBundle
from holdfast.models.ensemble import TREE_MODELS, TreeEnsemble
from holdfast.models.knn import NeighborModel
from holdfast.models.learning import Model
from holdfast.models.linear import LinearModel
from holdfast.models.tree import LEAF, Tree
from holdfast.operators.scaling import Scaler
from holdfast.schema import ROW_SCHEMA, SCHEMAS
from holdfast.session import map_concurrently, run_concurrently, small_frame
from holdfast.sources.tables import coalesce_to_one_file, read_table, write_table
from holdfast.sources.versions import table_folder


def _tree_from_nodes(nodes: pa.StructArray, feature_names: pa.Array) -> Tree:
    def extract_field(name: str, fill_value: float) -> np.ndarray:
        return pc.struct_field(nodes, name).fill_null(fill_value).to_numpy()

    return Tree(
        feature=pc.index_in(pc.struct_field(nodes, "feature"), feature_names)
        .fill_null(LEAF)
        .to_numpy(),
        threshold=extract_field("threshold", 0.0),
        left=extract_field("left_node", 0),
        right=extract_field("right_node", 0),
        cover=extract_field("cover", 0).astype(float),
        value=extract_field("leaf_value", 0.0),
    )


def _nodes_of_tree(tree: Tree, feature_names: pa.Array) -> pa.StructArray:
    is_leaf = tree.feature == LEAF
    columns = {
        "feature": feature_names.take(pa.array(tree.feature, mask=is_leaf)),
        "threshold": pa.array(tree.threshold, mask=is_leaf),
        "left_node": pa.array(tree.left, pa.int32(), mask=is_leaf),
        "right_node": pa.array(tree.right, pa.int32(), mask=is_leaf),
        "cover": pa.array(tree.cover.astype(np.int64)),
        "leaf_value": pa.array(tree.value, mask=~is_leaf),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _tree_table(spark: SparkSession, bundle: ModelBundle) -> DataFrame:
    feature_names = pa.array(bundle.scaler.names, pa.string())
    trees = [
        (name, tree)
        for name, model in bundle.models.items()
        if name in TREE_MODELS
        for tree in model.trees
    ]
    node_arrays = [_nodes_of_tree(tree, feature_names) for _, tree in trees]
    table = pa.table(
        {
            "tree_id": np.arange(1, len(trees) + 1),
            "model_name": [name for name, _ in trees],
            "nodes": to_list_array(
                [len(nodes) for nodes in node_arrays], pa.concat_arrays(node_arrays)
            ),
        }
    )
    return spark.createDataFrame(table, SCHEMAS["model_trees"])


def write_models(spark: SparkSession, bundle: ModelBundle, folder: str) -> None:
    """Write a model bundle to the version folder being published."""
    scaler, models = bundle.scaler, bundle.models
    coefficients = (
        models["logistic"].coefficients
        if "logistic" in models
        else [0.0] * scaler.width
    )
    feature_nos = range(1, scaler.width + 1)
    table_rows = {
        "saved_models": [
            (name, getattr(model, "intercept", 0.0)) for name, model in models.items()
        ],
        "model_features": zip(
            scaler.names,
            feature_nos,
            scaler.means,
            scaler.stds,
            bundle.background,
            coefficients,
        ),
    }
    tables = {
        name: coalesce_to_one_file(small_frame(spark, rows, SCHEMAS[name]))
        for name, rows in table_rows.items()
    }
    if any(name in TREE_MODELS for name in models):
        tables["model_trees"] = _tree_table(spark, bundle)
    if "knn" in models:
        tables["model_points"] = models["knn"].points.withColumn(
            "voters", F.lit(models["knn"].k)
        )
    map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )


def _feature_rows(spark: SparkSession, folder: str) -> list[Row]:
    rows = sorted(
        read_table(spark, folder, "model_features").collect(),
        key=lambda row: row.feature_no,
    )
    if not rows:
        raise MissingInputError(f"The feature list in {folder} is empty.")
    return rows


def load_scaler(spark: SparkSession, root: str) -> Scaler:
    """Load only the saved scaler and its feature list."""
    return Scaler.from_rows(_feature_rows(spark, table_folder(spark, root)))


def _load(
    spark: SparkSession, root: str, select_names: Callable[[list[str]], Sequence[str]]
) -> ModelBundle:
    folder = table_folder(spark, root)
    model_rows, feature_rows = run_concurrently(
        spark,
        read_table(spark, folder, "saved_models").collect,
        lambda: _feature_rows(spark, folder),
    )
    intercepts = dict(model_rows)
    scaler = Scaler.from_rows(feature_rows)
    names = select_names(sorted(intercepts))
    if not names or not set(names) <= set(intercepts):
        raise MissingInputError(
            f"Wanted the models {list(names)}, but {folder} holds {sorted(intercepts)}."
        )

    @cache
    def load_trees() -> pa.Table:
        return read_table(spark, folder, "model_trees").toArrow().sort_by("tree_id")

    def build(name: str) -> Model:
        if name == "logistic":
            return LinearModel(
                intercepts[name], tuple(row.coefficient for row in feature_rows)
            )
        if name == "knn":
            points_df = read_table(
                spark, folder, "model_points", f"{ROW_SCHEMA}, voters int"
            )
            return NeighborModel(
                points_df.drop("voters"), scaler.width, points_df.first().voters
            )
        node_arrays = (
            load_trees().filter(pc.field("model_name") == name)["nodes"]
            if name in TREE_MODELS
            else []
        )
        if not len(node_arrays):
            raise MissingInputError(f"{folder} has no trees for the model '{name}'.")
        feature_names = pa.array(scaler.names, pa.string())
        trees = [_tree_from_nodes(nodes.values, feature_names) for nodes in node_arrays]
        return TreeEnsemble(name, trees, scaler.width, intercepts[name])

    return ModelBundle(
        scaler,
        tuple(row.background for row in feature_rows),
        {name: build(name) for name in names},
    )


def load_models(
    spark: SparkSession, root: str, names: Sequence[str] | None = None
) -> ModelBundle:
    """Load the named models (all by default) from a published bundle or an unversioned folder of model tables."""
    return _load(
        spark, root, lambda saved_names: saved_names if names is None else names
    )


def load_logistic(spark: SparkSession, root: str) -> ModelBundle:
    """Load only the logistic regression model."""
    return load_models(spark, root, [LinearModel.name])


def load_served(spark: SparkSession, root: str, name: str | None = None) -> ModelBundle:
    """Load the named model for serving. Default to the only saved model, or the logistic model if there are several."""
    if name:
        return load_models(spark, root, [name])
    return _load(
        spark,
        root,
        lambda saved_names: (
            saved_names if len(saved_names) == 1 else [LinearModel.name]
        ),
    )
