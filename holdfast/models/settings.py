"""Baseline hyperparameters for the four classifier types, and the search spaces used for tuning."""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from holdfast.schema import SEED


@dataclass(frozen=True)
class LogisticSettings:
    c: float = 1.0
    name = "logistic"


@dataclass(frozen=True)
class ForestSettings:
    tree_count: int = 100
    max_depth: int = 20
    min_split_rows: int = 2
    name = "forest"


@dataclass(frozen=True)
class BoostedSettings:
    tree_count: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    name = "boosted"


@dataclass(frozen=True)
class KnnSettings:
    k: int = 15
    name = "knn"


Settings = LogisticSettings | ForestSettings | BoostedSettings | KnnSettings
BASELINES = (LogisticSettings(), ForestSettings(), BoostedSettings(), KnnSettings())

# Model name -> (settings class, candidate values per hyperparameter, number of combinations to sample).
SEARCH_SPACES = {
    "logistic": (LogisticSettings, [(0.01, 0.1, 1.0, 10.0, 100.0)], 5),
    "forest": (ForestSettings, [(50, 100), (10, 20), (2, 5)], 4),
    "boosted": (BoostedSettings, [(100, 200, 300), (3, 5, 7), (0.01, 0.05, 0.1)], 10),
}


class FitSpec(NamedTuple):
    """Specifies a model to train on all rows except the `held_out` fold."""

    settings: Settings
    held_out: int | None = None


def sample_candidates(model_name: str, seed: int = SEED) -> list[Settings]:
    """Randomly sample distinct hyperparameter combinations from a model's search space, returned in grid order.

    For boosting, each sampled depth and learning rate is paired with all tree counts, as one training run covers them.
    """
    settings_cls, grid, count = SEARCH_SPACES[model_name]
    rng = random.Random(seed)
    if settings_cls is BoostedSettings:
        runs = rng.sample(list(product(*grid[1:])), math.ceil(count / len(grid[0])))
        sampled = [(tree_count, *run) for run in runs for tree_count in grid[0]][:count]
    else:
        sampled = rng.sample(list(product(*grid)), count)
    return [settings_cls(*values) for values in sorted(sampled)]
