"""Walk-forward backtests for the win and score models.

Each fold fits its own scaler, weights and temperature on earlier games only. The win model's regularization penalties
are tuned as in production: validate on the season before the fold's, after training on the seasons before that.
All folds are fitted in shared passes over one materialized copy of the games, each warm-started from its selected
model. Fold membership (per game) and weights (per entity) are stored as arrays, which avoids a shuffle per fold.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.config import MAX_WEEKS, SEED, WEEK_KEY
from matchcast.evaluation.metrics import (
    METRICS,
    compute_probability_metrics,
    compute_score_errors,
)
from matchcast.features.games import HAS_BOTH_SCORES
from matchcast.functions.numeric import double_array_literal, sigmoid
from matchcast.models.linear import fit_ridge_per_subset, linear_scores
from matchcast.models.roster import Roster
from matchcast.models.scaling import feature_array, fit_scalers, matching_subset_ids
from matchcast.models.scores import (
    PROJECTION_COLUMNS,
    RIDGE_PENALTY,
    SCORE_COLUMNS,
    with_projections,
)
from matchcast.models.temperature import loss_curves
from matchcast.models.win import (
    IS_TRAINABLE,
    IndexedGames,
    SelectionResult,
    build_model_inputs,
)
from matchcast.operators.holdout import cut_offs, draw
from matchcast.runtime import (
    checkpoint_to_shared_dir,
    collect_bounded,
    run_concurrently,
    log_report,
    create_small_df,
)

log = logging.getLogger(__name__)

# Each weekly fold holds out 1 / CALIBRATION_HOLDOUT_DIVISOR of its earlier games for calibration.
# Folds with fewer than MIN_CALIBRATION_GAMES earlier games fall back to DEFAULT_TEMPERATURE.
CALIBRATION_HOLDOUT_DIVISOR = 5
MIN_CALIBRATION_GAMES = 64
DEFAULT_TEMPERATURE = 1.55
FIRST_WEEKLY_FOLD = 2

_METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRICS)


@dataclass(frozen=True)
class Fold:
    """SQL predicates and counts for a fold's history (``earlier``) and evaluation set (``evaluated``)."""

    name: str
    earlier: str
    evaluated: str
    earlier_labels: Counter
    n_eval: int

    @property
    def n_earlier(self) -> int:
        return self.earlier_labels.total()


def season_backtest(pregame_rows: DataFrame) -> DataFrame:
    """For each season with history, train on all earlier seasons and evaluate before and after calibration."""
    inputs = checkpoint_to_shared_dir(build_model_inputs(pregame_rows))
    label_counts = _count_labels_by_week(inputs)
    folds = []
    for season in sorted({season for season, _ in label_counts}):
        earlier_labels = sum(
            (
                counts
                for week_key, counts in label_counts.items()
                if week_key[0] < season
            ),
            Counter(),
        )
        n_eval = sum(
            counts.total()
            for week_key, counts in label_counts.items()
            if week_key[0] == season
        )
        if earlier_labels and n_eval:
            folds.append(
                Fold(
                    str(season),
                    f"season < {season}",
                    f"season = {season}",
                    earlier_labels,
                    n_eval,
                )
            )
        else:
            log.warning(
                "season %s is skipped for lack of %s",
                season,
                "earlier games" if n_eval else "scores",
            )

    results = []
    if folds:
        games, selection = _select_models_by_season(
            inputs, label_counts, [int(fold.name) for fold in folds]
        )
        scored_df = _fit_and_score_folds(
            games,
            folds,
            selection,
            range(len(folds)),
            calibrates=["false"] * len(folds),
        )
        curves = loss_curves(scored_df, ["fold"])
        temperatures = [
            curves[index,].best_temperature() for index in range(len(folds))
        ]
        for fold, metrics in zip(
            folds, _compute_fold_metrics(scored_df, temperatures), strict=True
        ):
            results.append(
                {
                    "fold": fold.name,
                    "n_train": fold.n_earlier,
                    "n_eval": fold.n_eval,
                    **metrics,
                }
            )
    schema = f"fold string, n_train bigint, n_eval bigint, temperature double, logloss_raw double, {_METRICS_SCHEMA}"
    return _build_report(inputs.sparkSession, results, schema)


def weekly_backtest(
    pregame_rows: DataFrame, season: int, seed: int = SEED
) -> DataFrame:
    """Per week of a season: train on most earlier games, calibrate on the held-out rest, then score the week."""
    inputs = checkpoint_to_shared_dir(
        build_model_inputs(pregame_rows.filter(f"season <= {season}")).withColumn(
            "draw", draw(seed=seed)
        )
    )
    label_counts = _count_labels_by_week(inputs)
    folds = []
    for fold_season, week in sorted(label_counts):
        earlier_labels = sum(
            (
                counts
                for week_key, counts in label_counts.items()
                if week_key < (season, week)
            ),
            Counter(),
        )
        if (
            fold_season == season
            and week >= FIRST_WEEKLY_FOLD
            and earlier_labels
            and label_counts[season, week]
        ):
            earlier_sql = f"(season < {season} OR week < {week})"
            eval_sql = f"season = {season} AND week = {week}"
            folds.append(
                Fold(
                    str(week),
                    earlier_sql,
                    eval_sql,
                    earlier_labels,
                    label_counts[season, week].total(),
                )
            )

    results = []
    if folds:
        quotas = [_compute_calibration_quotas(fold.earlier_labels) for fold in folds]
        (games, selection), holdout_conditions = run_concurrently(
            inputs.sparkSession,
            lambda: _select_models_by_season(inputs, label_counts, [season]),
            lambda: _build_holdout_conditions(inputs, folds, quotas),
        )
        scored_df = _fit_and_score_folds(
            games, folds, selection, [0] * len(folds), holdout_conditions
        )
        curves = loss_curves(scored_df.filter("calibrates"), ["fold"])
        temperatures = [
            curves[index,].safe_temperature() if sum(quota) else DEFAULT_TEMPERATURE
            for index, quota in enumerate(quotas)
        ]
        for fold, quota, metrics in zip(
            folds, quotas, _compute_fold_metrics(scored_df, temperatures), strict=True
        ):
            sizes = {
                "n_train": fold.n_earlier - sum(quota),
                "n_calib": sum(quota),
                "n_eval": fold.n_eval,
            }
            results.append({"fold": fold.name, **sizes, **metrics})
    schema = f"fold string, n_train bigint, n_calib bigint, n_eval bigint, temperature double, {_METRICS_SCHEMA}"
    return _build_report(inputs.sparkSession, results, schema)


def run_score_backtest(
    pregame_rows: DataFrame, features: Sequence[str], penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Project scores for all games, played or not, in each season with history, using models fitted on earlier seasons.

    With pre-game rows there is no leakage, so the errors logged per season reflect expected out-of-sample performance.
    """
    games = checkpoint_to_shared_dir(
        pregame_rows.select(
            "game_id", *WEEK_KEY, *SCORE_COLUMNS, feature_array(pregame_rows, features)
        )
    )
    played_counts = collect_bounded(
        games.groupBy("season").agg(F.expr(f"count_if({HAS_BOTH_SCORES})")),
        MAX_WEEKS,
        "seasons",
    )
    train_sizes = {
        season: sum(n for other_season, n in played_counts if other_season < season)
        for season, _ in sorted(played_counts)
    }
    for season in [season for season, n_train in train_sizes.items() if not n_train]:
        log.warning("season %s is skipped for lack of earlier games", season)
        del train_sizes[season]
    columns = ["game_id string", "season int", "week int", "n_train bigint"]
    columns += [f"{name} double" for name in (*PROJECTION_COLUMNS, "margin_error")]
    if not train_sizes:
        return create_small_df(games.sparkSession, [], ", ".join(columns))

    train_df = games.filter(HAS_BOTH_SCORES).withColumn(
        "subsets", matching_subset_ids([f"season < {season}" for season in train_sizes])
    )
    fits = fit_ridge_per_subset(
        train_df,
        fit_scalers(train_df, len(features), len(train_sizes)),
        SCORE_COLUMNS,
        penalty,
    )
    fold_index = (
        F.array_position(F.lit(list(train_sizes)), F.col("season")).cast("int") - 1
    )
    points_df = (
        games.filter(F.col("season").isin(*train_sizes))
        .withColumn(
            "points", linear_scores([model for models, _ in fits for model in models])
        )
        .withColumns(
            {
                "fold": fold_index,
                "n_train": F.lit(list(train_sizes.values()))[fold_index].cast("bigint"),
            }
        )
        .selectExpr(
            "*",
            "points[2 * fold] AS home_points",
            "points[2 * fold + 1] AS away_points",
        )
    )
    projected_df = checkpoint_to_shared_dir(
        with_projections(points_df).select(
            "game_id", *WEEK_KEY, "n_train", *PROJECTION_COLUMNS, *SCORE_COLUMNS
        )
    )
    log_report(
        log,
        "score errors by season",
        compute_score_errors(
            projected_df, ["season"], "pred_home_score", "pred_away_score"
        ),
    )
    return projected_df.withColumn(
        "margin_error", F.expr("pred_margin - (home_score - away_score)")
    ).drop(*SCORE_COLUMNS)


def _count_labels_by_week(inputs: DataFrame) -> dict[tuple[int, int], Counter]:
    """Count trainable games by label for every scheduled ``(season, week)``."""
    counts_df = inputs.groupBy(*WEEK_KEY).agg(
        *(F.expr(f"count_if({IS_TRAINABLE} AND label = {label})") for label in (0, 1))
    )
    rows = collect_bounded(counts_df, MAX_WEEKS, "weeks")
    return {
        (season, week): +Counter({0: n_losses, 1: n_wins})
        for season, week, n_losses, n_wins in rows
    }


def _compute_calibration_quotas(label_counts: Counter) -> tuple[int, int]:
    """Return the number of home losses and home wins in a calibration holdout stratified by label."""
    if label_counts.total() < MIN_CALIBRATION_GAMES:
        return 0, 0
    n_holdout = math.ceil(label_counts.total() / CALIBRATION_HOLDOUT_DIVISOR)
    n_wins = round(n_holdout * label_counts[1] / label_counts.total())
    return n_holdout - n_wins, n_wins


def _build_holdout_conditions(
    inputs: DataFrame, folds: Sequence[Fold], quotas: Sequence[tuple[int, int]]
) -> list[str]:
    candidates_df = inputs.filter(IS_TRAINABLE).select(
        "label",
        "draw",
        F.explode(matching_subset_ids([fold.earlier for fold in folds])).alias("fold"),
    )
    quota = double_array_literal(quotas)[F.col("fold")][F.col("label")].cast("bigint")
    thresholds = defaultdict(str)
    for row in cut_offs(candidates_df, ["fold", "label"], quota):
        thresholds[row.fold, row.label] = row.cut_off
    return [
        f"({fold.earlier} AND draw <= IF(label = 1, '{thresholds[index, 1]}', '{thresholds[index, 0]}'))"
        for index, fold in enumerate(folds)
    ]


def _select_models_by_season(
    inputs: DataFrame,
    label_counts: dict[tuple[int, int], Counter],
    seasons: Sequence[int],
) -> tuple[IndexedGames, SelectionResult]:
    """Select a model for each season from earlier data, using the default if candidates have no training data."""
    trainable_df = inputs.filter(IS_TRAINABLE)
    first_season = min(season for (season, _), counts in label_counts.items() if counts)
    games = IndexedGames.of(trainable_df, Roster.of(trainable_df))
    train_conditions = [f"season < {season - 1}" for season in seasons]
    return games, games.select(
        train_conditions,
        [f"season = {season - 1} AND season > {first_season}" for season in seasons],
    )


def _fit_and_score_folds(
    games: IndexedGames,
    folds: Sequence[Fold],
    selection: SelectionResult,
    model_indices: Sequence[int],
    calibrates: Sequence[str],
) -> DataFrame:
    """Fit each fold and return its ``logit`` for its evaluation games and calibration holdout.

    ``calibrates`` holds each fold's holdout predicate. ``model_indices`` maps each fold to the model in ``selection``
    that provides its penalties and warm-start coefficients.
    """
    fold_holdouts = list(zip(folds, calibrates, strict=True))
    train_conditions = [
        f"{fold.earlier} AND NOT {condition}" for fold, condition in fold_holdouts
    ]
    penalties = [selection.chosen[index] for index in model_indices]
    models = games.fit(
        train_conditions, penalties, selection.models.take(model_indices).coefficients
    )
    scored_df = games.score(
        models,
        [f"{fold.evaluated} OR {condition}" for fold, condition in fold_holdouts],
    )
    eval_fold = F.get(matching_subset_ids([fold.evaluated for fold in folds]), 0).alias(
        "own_fold"
    )
    return (
        checkpoint_to_shared_dir(scored_df.select("label", eval_fold, "logits"))
        .selectExpr("*", "posexplode(logits) AS (fold, logit)")
        .filter("logit IS NOT NULL")
        .selectExpr(
            "fold", "label AS y_home", "logit", "NOT fold <=> own_fold AS calibrates"
        )
    )


def _compute_fold_metrics(
    scored_df: DataFrame, temperatures: Sequence[float]
) -> list[dict]:
    """Return each fold's temperature, calibrated ``METRICS`` and uncalibrated log-loss."""
    stacked_df = (
        scored_df.filter("NOT calibrates")
        .withColumn("temperature", double_array_literal(temperatures)[F.col("fold")])
        .selectExpr(
            "fold",
            "y_home",
            "stack(2, false, logit, true, logit / temperature) AS (is_scaled, logit)",
        )
    )
    metrics_df = compute_probability_metrics(
        stacked_df, ["fold", "is_scaled"], sigmoid("logit")
    )
    metrics_by_key = {(row.fold, row.is_scaled): row for row in metrics_df.collect()}
    return [
        {"temperature": temperature, "logloss_raw": metrics_by_key[fold, False].logloss}
        | {name: metrics_by_key[fold, True][name] for name in METRICS}
        for fold, temperature in enumerate(temperatures)
    ]


def _build_report(spark: SparkSession, results: list[dict], schema: str) -> DataFrame:
    """Build a report with one row per fold and a final row with each metric's unweighted mean, ignoring nulls."""
    if results:
        mean_row = {
            "fold": "mean",
            "n_eval": sum(result["n_eval"] for result in results),
        }
        for name in ("logloss_raw", *METRICS):
            non_null_values = [
                result[name] for result in results if result[name] is not None
            ]
            mean_row[name] = fmean(non_null_values) if non_null_values else None
        results = [*results, mean_row]
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_small_df(
        spark,
        [[result.get(name) for name in column_names] for result in results],
        schema,
    )
