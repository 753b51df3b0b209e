"""A quality classifier based on a sparse rule ensemble (Friedman and Popescu's RuleFit, 2008).

Spark ML trains shallow trees on text statistics. The path to each node becomes a candidate rule, and lasso logistic
regression selects a small subset. Scoring is a single column expression, with no model to broadcast and no Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import without_codegen
from holdfast.functions.numbers import logistic
from holdfast.llm.quality.rules import (
    MAX_EXAMPLES,
    Condition,
    Rule,
    labelled_statistics,
)
from holdfast.llm.quality.statistics import (
    FEATURES,
    filter_by_statistics,
    text_statistics,
)
from holdfast.models.spark_trees import plain_trees
from holdfast.models.tree import LEAF, Tree
from holdfast.session import materialize, releases_scratch

# Minimum score (inclusive) for a document to be classified as good.
KEEP_THRESHOLD = 0.3


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters. `max_examples` caps the training set size, and a higher `lasso` penalty selects fewer rules."""

    max_examples: int = MAX_EXAMPLES
    trees: int = 20
    max_conditions: int = 3
    thresholds_per_statistic: int = 512
    lasso: float = 0.001
    seed: int = 42


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality as an expression over the `text_statistics` columns."""
        terms = (
            F.when(rule.column(), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return logistic(sum(terms, F.lit(self.intercept)))


def extract_path_rules(
    tree: Tree, node: int = 0, path: tuple[Condition, ...] = ()
) -> Iterator[Rule]:
    """Yield a rule for the decision path to each descendant of `node`."""
    if tree.feature[node] != LEAF:
        for child, above in ((tree.left[node], False), (tree.right[node], True)):
            child_path = (
                *path,
                Condition(
                    FEATURES[tree.feature[node]], above, float(tree.threshold[node])
                ),
            )
            yield Rule(child_path).simplified()
            yield from extract_path_rules(tree, child, child_path)


def _to_ml_input(examples: DataFrame, feature_cols: Sequence[Column]) -> DataFrame:
    features = array_to_vector(
        without_codegen(F.array(*(col.cast("double") for col in feature_cols)))
    )
    return examples.select(
        F.col("good").cast("double").alias("label"), features.alias("features")
    )


def _generate_candidate_rules(
    examples: DataFrame, settings: EnsembleSettings
) -> list[Rule]:
    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_conditions,
        maxBins=settings.thresholds_per_statistic,
        seed=settings.seed,
    )
    forest = classifier.fit(_to_ml_input(examples, list(map(F.col, FEATURES))))
    return list(
        dict.fromkeys(
            rule
            for tree in plain_trees(examples.sparkSession, forest)
            for rule in extract_path_rules(tree)
        )
    )


@releases_scratch
def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    settings: EnsembleSettings = EnsembleSettings(),
) -> RuleEnsemble:
    """Fit an ensemble on at most `max_examples` labeled documents. See `labelled_statistics` for label edge cases.

    If the sample has only one class or its features are uninformative, the result is an intercept-only model that
    predicts the smoothed fraction of good documents (0.5 for an empty sample).
    """
    sample = labelled_statistics(documents, labels, settings.max_examples)
    # Sort the bounded sample into a single partition so the forest's random sampling is reproducible on any cluster.
    examples = materialize(sample.repartition(1).sortWithinPartitions("draw")).coalesce(
        1
    )
    num_good, num_bad = examples.agg(
        F.count_if("good"), F.count_if(~F.col("good"))
    ).first()
    rules = (
        _generate_candidate_rules(examples, settings) if num_good and num_bad else []
    )
    if not rules:
        return RuleEnsemble(math.log((num_good + 1) / (num_bad + 1)), {})
    indicators = _to_ml_input(examples, [rule.column() for rule in rules])
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=settings.lasso,
        standardization=False,
        weightCol="count",
    )
    model = lasso.fit(materialize(indicators.groupBy("label", "features").count()))
    weights = {
        rule: weight
        for rule, weight in zip(rules, model.coefficients.toArray().tolist())
        if weight
    }
    return RuleEnsemble(model.intercept, weights)


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return doc_id, score (0 to 1) and predicted (1 if score >= `threshold`, otherwise 0) for each input row.

    The score depends only on the full text, and null text is treated as empty. Duplicate rows and rows with a null
    id are scored normally, and extra columns are ignored.
    Long texts are not truncated, and empty input returns no rows.
    """
    statistics = text_statistics(documents, F.col("doc_id"))
    scores = statistics.select(
        F.col("carried").alias("doc_id"), model.score().alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_score(
    documents: DataFrame, model: RuleEnsemble, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the documents that `score_quality` classifies as good, preserving all input columns."""
    return filter_by_statistics(documents, model.score() >= threshold)
