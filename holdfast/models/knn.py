"""K-nearest neighbours (k-NN) classification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import PROBABILITY_COLUMN
from holdfast.models.settings import FitSpec, KnnSettings
from holdfast.models.training_set import TrainingSet
from holdfast.operators.neighbors import EXACT, nearest_neighbors
from holdfast.schema import LABEL, ROW_COLUMNS


@dataclass(frozen=True, eq=False)
class NeighborModel:
    """A k-NN classifier backed by its training DataFrame, which stays distributed."""

    points: DataFrame
    width: int
    k: int = KnnSettings.k
    recall: float = EXACT
    name = "knn"

    def vote(self, df: DataFrame) -> DataFrame:
        """Return each row's id and label, the churn rate among its neighbours, and their ids, nearest first."""
        churners = F.filter("neighbors", lambda neighbor: neighbor[LABEL] == 1)
        churn_rate = F.try_divide(F.size(churners), F.size("neighbors"))
        knn_df = nearest_neighbors(df, self.points, self.k, self.width, self.recall)
        return knn_df.select(
            "row_id",
            LABEL,
            churn_rate.alias(PROBABILITY_COLUMN),
            F.col("neighbors.row_id").alias("neighbor_ids"),
        )


def fit_neighbor_models(
    training: TrainingSet, fits: Sequence[FitSpec]
) -> list[NeighborModel]:
    """Build one k-NN model per fit spec. No training is needed, as each model only references its training rows."""
    return [
        NeighborModel(
            training.without(fold).select(*ROW_COLUMNS), training.width, knn.k
        )
        for knn, fold in fits
    ]
