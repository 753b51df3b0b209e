"""Trained models bundled with the scaler and background data needed for scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.errors import InvalidDataError
from holdfast.models.learning import LocalModel, Model
from holdfast.operators.scaling import Scaler
from holdfast.operators.training_data import background_means


@dataclass(frozen=True, eq=False)
class ModelBundle:
    """Models keyed by name. `background` holds the scaled feature means used as the baseline for explanations."""

    scaler: Scaler
    background: tuple[float, ...]
    models: dict[str, Model]

    @classmethod
    def of(
        cls, model: Model, scaler: Scaler, real_training_df: DataFrame
    ) -> ModelBundle:
        """Create a bundle for a newly trained model."""
        return cls(
            scaler,
            background_means(real_training_df, scaler.width),
            {model.name: model},
        )

    def formulas(self) -> dict[str, LocalModel]:
        """Return the models for row-wise scoring or explanation, raising if any is not a `LocalModel`."""
        for name, model in self.models.items():
            if not isinstance(model, LocalModel):
                raise InvalidDataError(
                    f"The '{name}' model can only vote on prepared rows. Use another model here."
                )
        return self.models

    def only(self) -> LocalModel:
        """Return the single model of a bundle loaded for serving."""
        (model,) = self.formulas().values()
        return model
