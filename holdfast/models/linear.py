"""Logistic regression. Scoring and explanation use native column expressions that run in the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import vectors
from holdfast.functions.numbers import logistic
from holdfast.models.joint_logistic import solve_together
from holdfast.models.settings import FitSpec
from holdfast.models.training_set import TrainingSet
from holdfast.session import small_frame

MAX_ITERATIONS = 1000
# Iteratively reweighted least squares (IRLS) needs about ten passes over the data, while L-BFGS needs about a hundred
# because of nearly collinear dummies. However, the per-row cost of IRLS is quadratic in the number of features.
MAX_IRLS_FEATURES = 300
MAX_IRLS_ITERATIONS = 50
IRLS_TOLERANCE = 1e-4
# Smaller values make the log loss of a penalty row a closer approximation of a quadratic penalty.
PENALTY_SCALE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """Models the log-odds as a weighted sum of the scaled ``features``."""

    intercept: float
    coefficients: tuple[float, ...]
    name = "logistic"

    def output(self) -> Column:
        return vectors.dot("features", self.coefficients) + self.intercept

    def probability(self) -> Column:
        return logistic(self.output())

    def base_value(self, background: Sequence[float]) -> float:
        """Return the model output at the background feature means."""
        return self.intercept + math.fsum(
            weight * mean for weight, mean in zip(self.coefficients, background)
        )

    def contributions(self, background: Sequence[float]) -> Column:
        """Return each feature's contribution relative to `base_value`, i.e. the Shapley values of a linear model."""
        return vectors.weighted_differences(
            "features", background, self.coefficients
        ).cast("array<double>")


def _build_penalty_rows(spark: SparkSession, num_features: int, c: float) -> DataFrame:
    """Build one pseudo-observation per feature to apply an L2 penalty (Greenland and Christensen 2001).

    Each row's log loss approximates a constant plus coefficient ** 2 / (2 * c). The solver's built-in penalty cannot
    be used because it is relative to weights that change between iterations.
    """
    rows = [
        (0.5, inputs, 4 / (c * PENALTY_SCALE**2))
        for inputs in (PENALTY_SCALE * np.eye(num_features + 1)[1:]).tolist()
    ]
    penalty_df = small_frame(
        spark, rows, "label double, features array<double>, weight double"
    )
    return penalty_df.withColumn(
        "features", array_to_vector(F.col("features"))
    ).coalesce(1)


def _fit_irls(df: DataFrame, num_features: int, c: float) -> list[float] | None:
    """Fit with IRLS and return the intercept and coefficients, or None if the solver does not converge."""
    estimator = GeneralizedLinearRegression(
        family="binomial",
        fitIntercept=False,
        weightCol="weight",
        maxIter=MAX_IRLS_ITERATIONS,
        tol=IRLS_TOLERANCE,
    )
    model = estimator.fit(
        df.withColumn("weight", F.lit(1.0)).union(
            _build_penalty_rows(df.sparkSession, num_features, c)
        )
    )
    return (
        model.coefficients.toArray().tolist()
        if model.summary.numIterations < MAX_IRLS_ITERATIONS
        else None
    )


def _fit_lbfgs(df: DataFrame, row_count: int, c: float) -> list[float]:
    # Spark ML minimises the mean loss plus regParam times the penalty, which is the same objective divided by C * n.
    estimator = LogisticRegression(
        regParam=1 / (c * row_count), standardization=False, maxIter=MAX_ITERATIONS
    )
    model = estimator.fit(df)
    return [model.intercept, *model.coefficients.toArray().tolist()[1:]]


def fit_logistic_models(
    training: TrainingSet, fits: Sequence[FitSpec]
) -> list[LinearModel]:
    """Fit an L2-regularised logistic regression for each spec in `fits`.

    The objective is C times the summed log loss plus half the squared coefficients. The intercept is not penalised.
    Spark ML fits one model at a time, so multiple fits use a joint IRLS solver that shares passes over the data.
    """
    if training.width > MAX_IRLS_FEATURES:
        irls_weights = {}
    elif len(fits) > 1:
        irls_weights = solve_together(
            training.placed(), training.width, fits, MAX_IRLS_ITERATIONS, IRLS_TOLERANCE
        )
    else:
        irls_weights = {
            fit: _fit_irls(
                training.for_spark_ml(fit.held_out, with_constant=True),
                training.width,
                fit.settings.c,
            )
            for fit in fits
        }

    def fit_model(fit: FitSpec) -> LinearModel:
        df = training.for_spark_ml(fit.held_out, with_constant=True)
        c = fit.settings.c
        weights = irls_weights.get(fit)
        intercept, *coefficients = weights or _fit_lbfgs(
            df, training.size(fit.held_out), c
        )
        return LinearModel(intercept, tuple(coefficients))

    return training.map_fits(fit_model, fits)
