import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from holdfast.models.settings import sample_candidates
from tests.tables import vector_rows

WIDTH = 6


def make_classification_data(num_rows, seed):
    """Generate features and binary labels that depend on a step function and an interaction term.

    The data includes a constant feature, a rare binary feature and duplicate feature vectors.
    """
    rng = np.random.default_rng(seed)
    points = np.column_stack(
        [rng.normal(size=(num_rows, 4)), np.ones(num_rows), rng.random(num_rows) < 0.01]
    )
    points[::10] = points[0]
    log_odds = 2 * np.sign(points[:, 0]) + 2 * (points[:, 1] > 0) * points[:, 2] - 0.5
    return points, (rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))).astype(int)


TRAIN = make_classification_data(6000, 1)
TEST = make_classification_data(3000, 2)


def predict_scores(spark, model):
    scored_df = vector_rows(spark, *TEST).select("row_id", model.probability())
    return np.array([row[1] for row in sorted(scored_df.collect())])


def predict_spark_ml_scores(spark, model):
    scored_df = model.transform(
        vector_rows(spark, *TEST).withColumn("features", array_to_vector("features"))
    )
    return np.array(
        [
            row[1][1]
            for row in sorted(
                scored_df.select("row_id", vector_to_array("probability")).collect()
            )
        ]
    )


def test_hyperparameter_candidates_are_distinct_and_reproducible():
    assert [settings.c for settings in sample_candidates("logistic")] == [
        0.01,
        0.1,
        1,
        10,
        100,
    ]
    assert [len(set(sample_candidates(name))) for name in ("forest", "boosted")] == [
        4,
        10,
    ]
    assert (
        sample_candidates("boosted")
        == sample_candidates("boosted")
        != sample_candidates("boosted", seed=1)
    )
