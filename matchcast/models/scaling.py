"""Feature selection, mean imputation and standardisation using training statistics."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.config import SIDES
from matchcast.features.games import BETTING_LINE_COLUMNS, VENUE_COLUMNS
from matchcast.features.matchups import MATCHUPS, UPSET_COLUMNS
from matchcast.features.vocabulary import INDEX_COLUMNS
from matchcast.functions.matrices import group_rows_by_subset, to_matrix
from matchcast.operators.moments import merge_moments_sql
from matchcast.operators.packing import numeric_array, numeric_column_names

# A feature with a standard deviation below this is treated as constant and is only centred.
MIN_SCALE = 1e-9

GAME_FEATURES = (
    "rest_diff",
    "is_div",
    "is_prime",
    "temp",
    "wind",
    "east_travel_diff",
    "west_travel_diff",
    *MATCHUPS,
    *UPSET_COLUMNS,
)
VENUE_PREFIXES = tuple(f"{name}_" for name in VENUE_COLUMNS)
NON_FEATURE_COLUMNS = frozenset(
    (*INDEX_COLUMNS, *BETTING_LINE_COLUMNS, "home_score", "away_score")
)


@dataclass(frozen=True)
class Scaler:
    """Per-feature training statistics: mean (used to impute nulls), post-imputation standard deviation, null count."""

    mean: list[float]
    scale: list[float]
    n_missing: list[int]

    @classmethod
    def neutral(cls, width: int) -> "Scaler":
        """Return a scaler with zero mean and unit scale, for features that are already scaled."""
        return cls([0.0] * width, [1.0] * width, [0] * width)

    def apply(self, values: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(values), 0.0, (values - self.mean) / self.scale)


def get_feature_groups(df: DataFrame) -> dict[str, list[str]]:
    """Return the game, home and away feature columns, excluding IDs, scores, labels and betting lines."""
    numeric_columns = numeric_column_names(df)
    groups = {
        "game": [
            name
            for name in numeric_columns
            if name in GAME_FEATURES or name.startswith(VENUE_PREFIXES)
        ]
    }
    for side in SIDES:
        groups[side] = [
            name
            for name in numeric_columns
            if name.startswith(f"{side}_") and name not in NON_FEATURE_COLUMNS
        ]
    empty_groups = [group for group, names in groups.items() if not names]
    if empty_groups:
        raise ValueError(
            f"the game rows have no features for the blocks: {', '.join(empty_groups)}"
        )
    return groups


def feature_array(df: DataFrame, names: Sequence[str]) -> Column:
    """Assemble the array column ``features`` in the given order.

    A missing roof or surface indicator column is 0 for every game. Any other missing feature is null, so scales to 0.
    """
    return numeric_array(df, names, zero_if_absent=VENUE_PREFIXES).alias("features")


def matching_subset_ids(conditions: Sequence[str]) -> Column:
    """Return an array column with the indices of the SQL conditions that each row satisfies."""
    indices_sql = ", ".join(
        f"IF({condition}, {index}, -1)" for index, condition in enumerate(conditions)
    )
    return F.expr(f"array_remove(array({indices_sql}), -1)")


def fit_scalers(df: DataFrame, width: int, n_subsets: int) -> list[Scaler]:
    """Fit one scaler per subset in a single pass, from the arrays ``features`` and ``subsets`` (a row's subset IDs)."""

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"], width)
            for subset, row_idx in enumerate(
                group_rows_by_subset(batch["subsets"], n_subsets)
            ):
                values = features[row_idx]
                n_observed = np.count_nonzero(~np.isnan(values), axis=0)
                with np.errstate(invalid="ignore"):
                    mean = np.nansum(values, axis=0) / n_observed
                    sum_sq_dev = np.nansum((values - mean) ** 2, axis=0)
                moments = {
                    "x_n": n_observed,
                    "x_mean": pa.array(mean, mask=n_observed == 0),
                    "x_scatter": sum_sq_dev,
                }
                flat_idx = subset * width + np.arange(width)
                yield pa.record_batch(
                    {"cell": flat_idx, "gaps": len(values) - n_observed, **moments}
                )

    moments_df = (
        df.select("features", "subsets")
        .mapInArrow(
            compute_batch_moments,
            "cell long, gaps long, x_n long, x_mean double, x_scatter double",
        )
        .groupBy("cell")
        .agg(F.sum("gaps"), *map(F.expr, merge_moments_sql("x")))
    )
    scalers = [Scaler.neutral(width) for _ in range(n_subsets)]
    for flat_idx, n_missing, n_observed, mean, sum_sq_dev in moments_df.collect():
        scaler = scalers[flat_idx // width]
        feature_idx = flat_idx % width
        scaler.n_missing[feature_idx] = n_missing
        if n_observed:
            # Imputed values equal the mean, so they add to the row count but not to the sum of squared deviations.
            stddev = (sum_sq_dev / (n_observed + n_missing)) ** 0.5
            scaler.mean[feature_idx] = mean
            scaler.scale[feature_idx] = 1.0 if stddev < MIN_SCALE else stddev
    return scalers


def fit_scaler(df: DataFrame, width: int) -> Scaler:
    return fit_scalers(df.selectExpr("features", "array(0) AS subsets"), width, 1)[0]


@dataclass(frozen=True)
class FeatureSpace:
    """Groups of feature columns in their saved order, with a single scaler for the concatenated features."""

    blocks: dict[str, list[str]]
    scaler: Scaler

    @property
    def names(self) -> list[str]:
        return [name for names in self.blocks.values() for name in names]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "FeatureSpace":
        groups = get_feature_groups(train_df)
        names = [name for group in groups.values() for name in group]
        return cls(
            groups,
            fit_scaler(train_df.select(feature_array(train_df, names)), len(names)),
        )

    @classmethod
    def from_dict(cls, data: dict) -> "FeatureSpace":
        return cls(data["blocks"], Scaler(**data["scaler"]))
