"""Team form features from prior weeks: each metric's lagged value, 4- and 8-game rolling means, trend and slope.

Windows count weeks with plays, not calendar weeks, and span season boundaries. These operators use window
functions and suit a small number of metrics; ``wide_form`` computes the same values for dozens at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchcast.config import TEAM_WEEK_KEY
from matchcast.operators.league_means import with_season_means
from matchcast.operators.windows import TEAM_WINDOW, as_of_join, trailing_mean_sql

# Window size in games and minimum number of non-null values for the short and long rolling means.
SHORT_GAMES, SHORT_NEEDS = 4, 2
LONG_GAMES, LONG_NEEDS = 8, 3
# The slope is fitted to at most this many of the latest non-null values in the long window.
SLOPE_WINDOW_SIZE = 5
# Missing form features are imputed up to and including this week.
EARLY_WEEKS = 3


def rolling_mean_exprs(
    metrics: Sequence[str], window_spec: str, skip: int = 1
) -> dict[str, str]:
    """Return window SQL for ``<metric>_l4`` and ``<metric>_l8``, keyed by column name."""
    windows = {"l4": (SHORT_GAMES, SHORT_NEEDS), "l8": (LONG_GAMES, LONG_NEEDS)}
    return {
        f"{metric}_{suffix}": trailing_mean_sql(
            metric, window_spec, window_size, min_periods, skip
        )
        for metric in metrics
        for suffix, (window_size, min_periods) in windows.items()
    }


def mean_and_trend_exprs(metric: str) -> list[str]:
    """Return select expressions for a metric's ``_l4``, ``_l8`` and ``_trend``. Both means must already exist."""
    return [
        f"{metric}_l4",
        f"{metric}_l8",
        f"{metric}_l4 - {metric}_l8 AS {metric}_trend",
    ]


def compute_prior_rolling_means(
    target_weeks: DataFrame, team_weeks: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Compute ``<metric>_l4`` and ``_l8`` from strictly earlier weeks for each target team-week, played or not."""
    mean_fields = ", ".join(
        f"{sql} AS {name}"
        for name, sql in rolling_mean_exprs(metrics, TEAM_WINDOW, skip=0).items()
    )
    end_of_week_means = team_weeks.selectExpr(
        *TEAM_WEEK_KEY, f"struct({mean_fields}) AS means"
    )
    return as_of_join(target_weeks, end_of_week_means, "team").select(
        *TEAM_WEEK_KEY, "means.*"
    )


def _slope_expr(array_col: str) -> str:
    """Return SQL for the least-squares slope of an array's values against their indices."""
    n = f"size({array_col})"
    weighted_sum = f"aggregate(transform({array_col}, (value, i) -> value * (i - ({n} - 1) / 2)), 0D, (a, b) -> a + b)"
    return (
        f"IF({n} >= {LONG_NEEDS}, {weighted_sum} * 12 / ({n} * ({n} * {n} - 1)), NULL)"
    )


def compute_form_by_metric(team_weeks: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per team-week and metric with ``lagged``, ``l4``, ``l8``, ``trend`` and ``slope5``.

    In a season's early weeks, null means are imputed with the league-wide season mean of ``lagged``, and a null
    trend or slope with 0.
    """
    prior_games_window = (
        f"OVER ({TEAM_WINDOW} ROWS BETWEEN {LONG_GAMES} PRECEDING AND 1 PRECEDING)"
    )
    rolling_stats = team_weeks.selectExpr(
        *TEAM_WEEK_KEY,
        *(
            f"lag({metric}) OVER ({TEAM_WINDOW}) AS {metric}_lagged"
            for metric in metrics
        ),
        *(
            f"collect_list({metric}) {prior_games_window} AS {metric}_known"
            for metric in metrics
        ),
        *(
            f"{sql} AS {name}"
            for name, sql in rolling_mean_exprs(metrics, TEAM_WINDOW).items()
        ),
    )
    metric_structs = ", ".join(
        f"struct('{metric}' AS metric, {metric}_lagged AS lagged, {metric}_l4 AS l4, {metric}_l8 AS l8, "
        f"slice({metric}_known, greatest(size({metric}_known) - {SLOPE_WINDOW_SIZE - 1}, 1), {SLOPE_WINDOW_SIZE}) AS latest, "
        f"league[{index}] AS usual)"
        for index, metric in enumerate(metrics)
    )

    def impute_early_weeks(value_expr: str, fill_expr: str) -> str:
        return f"coalesce({value_expr}, IF(week <= {EARLY_WEEKS}, {fill_expr}, NULL))"

    return (
        with_season_means(
            rolling_stats, [f"{metric}_lagged" for metric in metrics], "league"
        )
        .selectExpr(*TEAM_WEEK_KEY, f"inline(array({metric_structs}))")
        .selectExpr(
            *TEAM_WEEK_KEY,
            "metric",
            "lagged",
            f"{impute_early_weeks('l4', 'usual')} AS l4",
            f"{impute_early_weeks('l8', 'usual')} AS l8",
            f"{impute_early_weeks('l4 - l8', '0D')} AS trend",
            f"{impute_early_weeks(_slope_expr('latest'), '0D')} AS slope5",
        )
    )
