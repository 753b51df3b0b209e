"""Fit any combination of classifiers on one training set and generate predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import stack_rows
from holdfast.functions.risk import PROBABILITY_COLUMN
from holdfast.models.boosting import fit_boosted_models
from holdfast.models.ensemble import TreeEnsemble
from holdfast.models.forest import fit_forests
from holdfast.models.knn import NeighborModel, fit_neighbor_models
from holdfast.models.linear import LinearModel, fit_logistic_models
from holdfast.models.settings import FitSpec, Settings
from holdfast.models.training_set import TrainingSet
from holdfast.schema import LABEL
from holdfast.session import map_concurrently

# A local model scores and explains each row independently. A k-NN model requires a join.
LocalModel = LinearModel | TreeEnsemble
Model = LocalModel | NeighborModel

LEARNERS = {
    "logistic": fit_logistic_models,
    "forest": fit_forests,
    "boosted": fit_boosted_models,
    "knn": fit_neighbor_models,
}


def fit_models(training: TrainingSet, fits: Sequence[FitSpec]) -> dict[FitSpec, Model]:
    """Fit a model for each spec in `fits`, running different model types concurrently."""

    def fit_model_type(name: str) -> list[tuple[FitSpec, Model]]:
        matching_fits = [fit for fit in fits if fit.settings.name == name]
        return list(zip(matching_fits, LEARNERS[name](training, matching_fits)))

    names = dict.fromkeys(fit.settings.name for fit in fits)
    return {
        fit: model
        for fitted in map_concurrently(
            training.rows.sparkSession, fit_model_type, names
        )
        for fit, model in fitted
    }


def fit_on_all_rows(
    training: TrainingSet, candidates: Sequence[Settings]
) -> dict[str, Model]:
    """Fit one model per type on the full training set and return them keyed by name."""
    return {
        fit.settings.name: model
        for fit, model in fit_models(training, list(map(FitSpec, candidates))).items()
    }


def apply_models(
    df: DataFrame, outputs: Mapping[str, Mapping[str, Column]], *keep_cols: str
) -> DataFrame:
    """Return one row per input row and model, with ``model_name``, `keep_cols` and that model's `outputs`.

    All models share one pass over the rows and one transfer of their features to Python.
    """
    names = list(next(iter(outputs.values())))
    wide_cols = [
        exprs[name].alias(f"{name}_{i}")
        for i, exprs in enumerate(outputs.values())
        for name in names
    ]
    model_rows = [
        (model, *(F.col(f"{name}_{i}") for name in names))
        for i, model in enumerate(outputs)
    ]
    long_df = df.select(*keep_cols, *wide_cols).select(
        *keep_cols, stack_rows(["model_name", *names], model_rows)
    )
    return long_df.select("model_name", *keep_cols, *names)


def predict_probabilities(
    df: DataFrame, models: Mapping[str, LocalModel], *keep_cols: str
) -> DataFrame:
    """Return one row per input row and model, with ``model_name``, `keep_cols` and ``churn_probability``."""
    return apply_models(
        df,
        {
            name: {PROBABILITY_COLUMN: model.probability()}
            for name, model in models.items()
        },
        *keep_cols,
    )


def predict_labelled(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score labelled rows like `predict_probabilities`, but with any model type, including k-NN."""
    local_models = {
        name: model for name, model in models.items() if isinstance(model, LocalModel)
    }
    predictions = (
        [predict_probabilities(df, local_models, "row_id", LABEL)]
        if local_models
        else []
    )
    for name, model in models.items():
        if name not in local_models:
            predictions.append(
                model.vote(df).select(
                    F.lit(name).alias("model_name"), "row_id", LABEL, PROBABILITY_COLUMN
                )
            )
    return reduce(DataFrame.union, predictions)
