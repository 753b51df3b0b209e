"""Interpretable quality rules: a decision list learned by sequential covering (Cohen's IREP*, 1995).

Two fixed base rules are evaluated first, followed by the learned rules in training order. The first matching rule
determines the result. Inference is a single CASE expression over the document statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.quality.rules import (
    MAX_EXAMPLES,
    Condition,
    Rule,
    labelled_statistics,
)
from holdfast.llm.quality.statistics import (
    COUNTS,
    FEATURES,
    filter_by_statistics,
    text_statistics,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Every Nth example is held out while growing a rule, then used to prune the rule and accept or reject it.
PRUNE_EVERY = 3


def base_failed() -> Column:
    """Return whether a document fails a base rule: too few words, or too many words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules that override a default keep-or-drop decision."""

    rules: tuple[Rule, ...] = ()
    keeps_by_default: bool = True

    def kept(self) -> Column:
        case = F.when(base_failed(), False)
        for rule in self.rules:
            case = case.when(rule.column(), not self.keeps_by_default)
        return case.otherwise(self.keeps_by_default)

    def reason(self) -> Column:
        """Return a human-readable description of the first matching rule."""
        case = F.when(base_failed(), "too short or too repetitive")
        for rule in self.rules:
            case = case.when(rule.column(), str(rule))
        return case.otherwise("default")


class Examples(NamedTuple):
    """Feature arrays keyed by name, and a mask of positive examples (the class that the rules should predict)."""

    statistics: dict[str, np.ndarray]
    wanted: np.ndarray

    def where(self, mask: np.ndarray) -> Examples:
        return Examples(
            {name: values[mask] for name, values in self.statistics.items()},
            self.wanted[mask],
        )

    def precision(self, rule: Rule) -> float:
        """Return the rule's Laplace-smoothed precision, which shrinks toward 0.5 when it covers few examples."""
        covered_labels = self.wanted[rule.holds(self.statistics)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)


def _find_best_condition(examples: Examples) -> Condition | None:
    """Find the split with the highest FOIL gain, midway between adjacent values. Ties go to the first feature."""
    best_condition, best_gain = None, 0.0
    count = len(examples.wanted)
    positives = examples.wanted.sum()
    for name, values in examples.statistics.items():
        order = np.argsort(values)
        splits = np.flatnonzero(np.diff(values[order]))
        positives_below = np.cumsum(examples.wanted[order])[splits]
        sides = {
            True: (positives - positives_below, count - splits - 1),
            False: (positives_below, splits + 1),
        }
        for above, (true_positives, covered) in sides.items():
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / covered / (positives / count)
            )
            if gains.max(initial=0) > best_gain:
                split = splits[gains.argmax()]
                best_condition = Condition(
                    name, above, float(values[order[split : split + 2]].mean())
                )
                best_gain = gains.max()
    return best_condition


def _grow_rule(examples: Examples) -> list[Condition]:
    """Greedily add conditions until only positive examples are covered or no condition has a positive gain."""
    conditions = []
    while (
        examples.wanted.any()
        and not examples.wanted.all()
        and (condition := _find_best_condition(examples))
    ):
        conditions.append(condition)
        examples = examples.where(
            condition.holds(examples.statistics[condition.statistic])
        )
    return conditions


def cover(examples: Examples) -> list[Rule]:
    """Learn rules by sequential covering, stopping when a rule fails on the holdout set.

    Each iteration grows a rule, prunes its trailing conditions and removes the examples it covers.
    """
    rules = []
    while examples.wanted.any():
        rank_in_class = np.where(
            examples.wanted, np.cumsum(examples.wanted), np.cumsum(~examples.wanted)
        )
        is_holdout = rank_in_class % PRUNE_EVERY == 0
        conditions, holdout = _grow_rule(examples.where(~is_holdout)), examples.where(
            is_holdout
        )
        prefixes = (
            Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
        )
        rule = max(prefixes, key=holdout.precision, default=None)
        if rule is None or holdout.precision(rule) <= 0.5:
            break
        rules.append(rule.simplified())
        examples = examples.where(~rule.holds(examples.statistics))
    return rules


def learn_decision_list(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules for the minority class from at most `max_examples` labeled documents.

    Sampled documents that fail a base rule are excluded. See `labelled_statistics` for label edge cases. If there are
    no labels or the classes are tied, documents are kept by default.
    """
    sample = labelled_statistics(documents, labels, max_examples).where(~base_failed())
    rows = sorted(sample.select("draw", "good", *FEATURES).collect())
    _, good, *features = np.array(rows, float).reshape(len(rows), len(FEATURES) + 2).T
    keeps_by_default = bool(2 * good.sum() >= len(good))
    rules = cover(Examples(dict(zip(FEATURES, features)), good != keeps_by_default))
    return DecisionList(tuple(rules), keeps_by_default)


def evaluate_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return doc_id, the COUNTS columns of `text_statistics`, base_failed, kept and reason for each input row.

    Null and empty texts have no words and fail the base rules. A value equal to a threshold does not count as above
    it. Duplicate rows and rows with a null id are evaluated normally, and extra columns are ignored.
    Long texts are not truncated, and empty input returns no rows.
    """
    return text_statistics(documents, F.col("doc_id")).select(
        F.col("carried").alias("doc_id"),
        *COUNTS,
        base_failed().alias("base_failed"),
        rules.kept().alias("kept"),
        rules.reason().alias("reason"),
    )


def filter_by_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that `evaluate_rules` marks as kept, preserving all input columns."""
    return filter_by_statistics(documents, rules.kept())
