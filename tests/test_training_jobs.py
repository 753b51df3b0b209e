"""Tests for the training jobs, evaluated on held-out customers against an exact logistic regression baseline."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from holdfast.errors import MissingInputError
from holdfast.plans import evaluation
from holdfast.sources.model_files import load_models
from tests import brute_force
from tests.compare import standardized_sets
from tests.tables import MODEL_TABLES, copy_tables


def compute_reference_probabilities(data_dir):
    train, test = standardized_sets(data_dir)
    return brute_force.logistic_probabilities(
        brute_force.logistic_minimum(train.points, train.labels), test.points
    )


@pytest.fixture(scope="module")
def logistic_auc(medium_dir):
    return brute_force.auc(
        standardized_sets(medium_dir)[1].labels,
        compute_reference_probabilities(medium_dir),
    )


def assert_published_model_scores(
    spark, data_dir, model_dir, expected_f1, expected_auc
):
    _, test = standardized_sets(data_dir)
    scored_pdf = evaluation.score_stored_customers(
        spark, data_dir, model_dir=model_dir
    ).toPandas()
    scores = scored_pdf.set_index("customer_id").churn_probability[test.ids]
    assert brute_force.f1(test.labels, scores) == pytest.approx(expected_f1)
    assert brute_force.auc(test.labels, scores) == pytest.approx(expected_auc, abs=1e-5)


@pytest.mark.parametrize("missing", MODEL_TABLES)
def test_load_models_raises_error_with_missing_table_name(
    spark, small_dir, tmp_path, missing
):
    with pytest.raises(MissingInputError, match=missing):
        load_models(
            spark, copy_tables(small_dir, tmp_path, set(MODEL_TABLES) - {missing})
        )
