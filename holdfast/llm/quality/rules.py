"""Threshold rules over text statistics, and the labelled examples used to train them."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import uniform
from holdfast.llm.quality.statistics import text_statistics

Values = TypeVar("Values", Column, np.ndarray)

# Default maximum number of labelled documents used to fit a quality model.
MAX_EXAMPLES = 20_000


class Condition(NamedTuple):
    """A threshold predicate: ``statistic > threshold`` if `above`, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Values) -> Values:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """One or more conditions that must all hold."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_,
            (cond.holds(statistics[cond.statistic]) for cond in self.conditions),
        )

    def column(self) -> Column:
        """Return the rule as a boolean expression over the columns of `text_statistics`."""
        return self.holds(
            {cond.statistic: F.col(cond.statistic) for cond in self.conditions}
        )

    def simplified(self) -> Rule:
        """Return an equivalent rule with only the tightest lower and upper bound per statistic, in sorted order."""
        loosest_first = sorted(
            self.conditions,
            key=lambda cond: cond.threshold if cond.above else -cond.threshold,
        )
        return Rule(
            tuple(
                sorted(
                    {
                        (cond.statistic, cond.above): cond for cond in loosest_first
                    }.values()
                )
            )
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def labelled_statistics(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text_statistics`, the label ``good`` and a random ``draw`` for up to `max_examples` documents.

    `labels` has the columns doc_id and quality. Labels other than 0 and 1, or with no matching document, are ignored.
    Conflicting labels resolve to 0. Sampling uses a hash of doc_id, so it does not depend on row order.
    """
    draw = uniform("doc_id", "quality examples")
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", draw)
    )
    # Pre-filter so that the input to the final sort stays close to the limit, regardless of the partition count.
    fraction = (2 * max_examples + 100) / max(valid_labels.count(), 1)
    sample = F.broadcast(
        valid_labels.where(F.col("draw") < fraction)
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    examples = text_statistics(
        documents.select("doc_id", "text").join(sample, "doc_id"),
        F.struct("good", "draw"),
    )
    stats_struct = F.struct(*examples.drop("carried").columns)
    return (
        examples.groupBy("carried")
        .agg(F.min(stats_struct).alias("values"))
        .select("carried.*", "values.*")
    )
