"""Convert Spark ML tree ensembles to `Tree` objects, which can be pruned, explained and saved as tables."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import named
from holdfast.models.tree import Tree
from holdfast.session import releases_scratch, scratch_folder


@releases_scratch
def plain_trees(
    spark: SparkSession, model: RandomForestClassificationModel | GBTClassificationModel
) -> list[Tree]:
    """Extract a model's trees. Node values are the class 1 fraction for forests and log-odds for boosted trees.

    Spark ML exposes the nodes only in the saved model. Node ids start at 0 in each tree.
    """
    model_path = scratch_folder(spark, "trees")
    model.save(model_path)
    impurity_stats = F.col("nodeData.impurityStats")
    if isinstance(model, GBTClassificationModel):
        # Spark ML's margin is half the log-odds.
        cover = impurity_stats[0]
        value = (
            2 * F.lit(model.treeWeights)[F.col("treeID")] * F.col("nodeData.prediction")
        )
    else:
        cover = impurity_stats[0] + impurity_stats[1]
        value = F.try_divide(impurity_stats[1], cover)
    columns = {
        "feature": F.col("nodeData.split.featureIndex"),
        "threshold": F.get("nodeData.split.leftCategoriesOrThreshold", 0),
        "left": F.col("nodeData.leftChild"),
        "right": F.col("nodeData.rightChild"),
        "cover": cover,
        "value": value,
    }
    nodes_df = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", *named(columns)
    )
    nodes = (
        nodes_df.fillna(0)
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    return list(
        map(Tree, *(np.split(nodes[name].to_numpy(), roots[1:]) for name in columns))
    )
