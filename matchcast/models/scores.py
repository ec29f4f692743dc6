"""The two ridge models that project a game's home and away points."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.config import FIXTURE_COLUMNS, SIDES
from matchcast.features.games import HAS_BOTH_SCORES
from matchcast.functions.numeric import finite_or_null
from matchcast.models.linear import LinearModel, fit_ridge, linear_scores
from matchcast.models.scaling import FeatureSpace, feature_array

RIDGE_PENALTY = 10.0
SCORE_COLUMNS = [f"{side}_score" for side in SIDES]
PROJECTION_COLUMNS = ["pred_home_score", "pred_away_score", "pred_margin", "pred_total"]
# Typical home and away points, used as the fallback when training means are unavailable.
DEFAULT_SCORES = (23.0, 21.0)


@dataclass(frozen=True)
class ScoreModels:
    """The home and away score models, with their feature order and the mean points of the training games."""

    features: list[str]
    models: list[LinearModel]
    target_means: list[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_space: FeatureSpace,
        penalty: float = RIDGE_PENALTY,
    ) -> "ScoreModels":
        labelled_df = train_df.filter(HAS_BOTH_SCORES).select(
            feature_array(train_df, feature_space.names), *SCORE_COLUMNS
        )
        return cls(
            feature_space.names,
            *fit_ridge(labelled_df, feature_space.scaler, SCORE_COLUMNS, penalty),
        )

    @classmethod
    def from_dict(cls, data: dict) -> "ScoreModels":
        models = [LinearModel.from_dict(model) for model in data["models"]]
        return cls(
            data["features"], models, data.get("target_means", list(DEFAULT_SCORES))
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Return each game with its actual scores and ``PROJECTION_COLUMNS``."""
        points = linear_scores(self.models, feature_array(df, self.features)).alias(
            "points"
        )
        predictions_df = df.select(*FIXTURE_COLUMNS, *SCORE_COLUMNS, points).selectExpr(
            "*", "points[0] AS home_points", "points[1] AS away_points"
        )
        return with_projections(predictions_df, self.target_means).select(
            *FIXTURE_COLUMNS, *SCORE_COLUMNS, *PROJECTION_COLUMNS
        )


def with_projections(
    games: DataFrame, fallback: Sequence[float] = DEFAULT_SCORES
) -> DataFrame:
    """Add ``PROJECTION_COLUMNS`` from raw ``home_points`` and ``away_points``, using ``fallback`` where not finite."""
    home, away = (
        F.coalesce(finite_or_null(f"{side}_points"), F.lit(default))
        for side, default in zip(SIDES, fallback, strict=True)
    )
    return games.withColumns(
        dict(
            zip(PROJECTION_COLUMNS, (home, away, home - away, home + away), strict=True)
        )
    )
