"""Forecast evaluation metrics. Each is a grouped aggregation, so it works at both game and play level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.numeric import as_column, clip_probability, is_finite, log_loss

METRICS = ["logloss", "brier", "auc", "accuracy"]
METRIC_EPSILON = 1e-7
SKILL_EPSILON = 1e-6
# Bins per unit of log-odds in each successively coarser round of the AUC aggregation. Double precision limits
# each bin to about a million rows, however skewed the probabilities are.
AUC_BIN_RESOLUTIONS = (2**34, 2**14, 0)


def compute_probability_metrics(
    df: DataFrame, keys: Sequence[str], p: Column | str, label: str = "y_home"
) -> DataFrame:
    """Compute ``n``, log-loss, Brier score, exact AUC and accuracy per group.

    AUC counts ties as half and is null for single-class groups. Rows with a null or non-finite probability are
    excluded. Rows with equal probability are pre-aggregated before the first shuffle, and no task sorts a whole group.
    """
    clipped_p = F.least(
        F.greatest("p", F.lit(METRIC_EPSILON)), F.lit(1 - METRIC_EPSILON)
    )
    totals_df = (
        df.select(*keys, label, as_column(p).alias("p"))
        .groupBy(*keys, F.when(is_finite("p"), clipped_p).alias("p"))
        .agg(
            F.expr(f"count_if({label} = 1) AS won"),
            F.expr(f"count_if({label} = 0) AS lost"),
        )
        .filter("p IS NOT NULL")
        .selectExpr(
            "*",
            "double(won) * lost / 2 AS ordered_pairs",
            "-(won * ln(p) + lost * ln(1 - p)) AS loss",
            "won * (1 - p) * (1 - p) + lost * p * p AS squared_error",
            "IF(p >= 0.5D, won, lost) AS correct",
        )
    )
    for resolution in AUC_BIN_RESOLUTIONS:
        totals_df = _merge_adjacent_bins(totals_df, keys, resolution)
    return totals_df.selectExpr(
        *keys,
        "won + lost AS n",
        "won AS n_won",
        "try_divide(loss, won + lost) AS logloss",
        "try_divide(squared_error, won + lost) AS brier",
        "try_divide(ordered_pairs, double(won) * lost) AS auc",
        "try_divide(correct, won + lost) AS accuracy",
    )


def _merge_adjacent_bins(
    totals_df: DataFrame, keys: Sequence[str], resolution: int
) -> DataFrame:
    """Aggregate rows into coarser bins, adding a concordant pair for each win and lower-ranked loss in the same bin."""
    losses_below_sql = f"sum(lost) OVER (PARTITION BY {', '.join(keys)}, block ORDER BY p ROWS UNBOUNDED PRECEDING) - lost"
    return (
        totals_df.selectExpr("*", f"floor(ln(p / (1 - p)) * {resolution}) AS block")
        .selectExpr("*", f"double({losses_below_sql}) AS losses_below")
        .groupBy(*keys, "block")
        .agg(
            F.expr("min(p) AS p"),
            F.expr("sum(ordered_pairs + won * losses_below) AS ordered_pairs"),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("won", "lost", "loss", "squared_error", "correct")
            ),
        )
        .drop("block")
    )


def compute_score_errors(
    games: DataFrame, keys: Sequence[str], home_pred_col: str, away_pred_col: str
) -> DataFrame:
    """Compute MAE and RMSE per group and ``target`` (home points, away points, margin), ignoring non-finite errors."""
    home_error = f"({home_pred_col} - home_score)"
    away_error = f"({away_pred_col} - away_score)"
    unpivot_sql = f"stack(3, 'home', {home_error}, 'away', {away_error}, 'margin', {home_error} - {away_error})"
    return (
        games.selectExpr(*keys, f"{unpivot_sql} AS (target, error)")
        .filter(is_finite("error"))
        .groupBy(*keys, "target")
        .agg(
            F.expr("count(*) AS n_games"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def reliability_bin(p: Column | str, n_bins: int = 10) -> Column:
    return F.floor(n_bins * as_column(p)).cast("int")


def compute_reliability_curve(
    df: DataFrame, keys: Sequence[str], p: Column | str, n_bins: int = 10
) -> DataFrame:
    """Compute the predicted and observed home-win rate per equal-width bin. Bins include their lower edge."""
    return (
        df.withColumn("p", as_column(p))
        .groupBy(*keys, reliability_bin("p", n_bins).alias("bin"))
        .agg(
            F.expr("count(*) AS n_games"),
            F.expr("avg(p) AS avg_p"),
            F.expr("avg(y_home) AS frac_pos"),
        )
    )


def compute_skill_vs_market(
    games: DataFrame, keys: Sequence[str], model_prob: Column, market_prob: Column
) -> DataFrame:
    """Compute Brier score and log-loss per group for the model, the market and the base rate.

    Efficiency is the fraction of the market's improvement over the base rate that the model achieves.
    """
    probs_df = games.select(
        *keys, "y_home", model_prob.alias("model"), market_prob.alias("market")
    ).filter("market IS NOT NULL")
    clipped_df = probs_df.withColumns(
        {name: clip_probability(name, SKILL_EPSILON) for name in ("model", "market")}
    )
    losses_df = clipped_df.groupBy(*keys).agg(
        F.expr("count(*) AS n_games"),
        F.expr("avg(y_home) AS rate"),
        *(
            F.expr(f"avg(pow({name} - y_home, 2)) AS brier_{name}")
            for name in ("model", "market")
        ),
        *(
            F.avg(log_loss(name, "y_home")).alias(f"logloss_{name}")
            for name in ("model", "market")
        ),
        F.expr(
            "-avg(market * ln(market) + (1 - market) * ln(1 - market)) AS market_entropy"
        ),
    )
    with_baseline_df = losses_df.withColumn(
        "base", clip_probability("rate", SKILL_EPSILON)
    ).selectExpr(
        "*",
        "rate * (1 - rate) AS brier_base",
        "-(rate * ln(base) + (1 - rate) * ln(1 - base)) AS logloss_base",
    )
    return with_baseline_df.selectExpr(
        *keys,
        "n_games",
        *(
            f"{loss}_{source}"
            for loss in ("brier", "logloss")
            for source in ("model", "market", "base")
        ),
        "1 - try_divide(brier_model, brier_base) AS brier_skill",
        *(
            f"IF({loss}_market < {loss}_base, ({loss}_base - {loss}_model) / ({loss}_base - {loss}_market), NULL)"
            f" AS efficiency_{loss}"
            for loss in ("brier", "logloss")
        ),
        "market_entropy",
    )
