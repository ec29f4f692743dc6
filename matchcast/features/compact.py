"""Compact feature table: eight offence and defence metrics computed over all regular-season plays."""

from pyspark.sql import DataFrame

from matchcast.config import REGULAR_SEASON, TEAM_WEEK_KEY, WEEK_KEY
from matchcast.features.form import LONG_GAMES, SHORT_GAMES
from matchcast.features.plays import PLAY_CONTEXT_COLUMNS, PLAY_KEY, distinct_plays
from matchcast.features.team_weeks import TEAM_WEEK_SIDE_KEY, pivot_sides, sum_by_team
from matchcast.operators.columns import non_key_columns
from matchcast.operators.windows import TEAM_WINDOW, trailing_mean_sql

IS_REGULAR_SEASON = f"season_type = '{REGULAR_SEASON}'"
PLAY_COLUMNS = (
    "epa",
    "success",
    "pass",
    "down",
    "yardline_100",
    "pass_touchdown",
    "rush_touchdown",
    "penalty",
    "penalty_yards",
)

_SUM_EXPRS = {
    "n": "1",
    "epa_sum": "epa",
    "epa_n": "int(epa IS NOT NULL)",
    "successes": "success",
    "success_n": "int(success IS NOT NULL)",
    "passes": "pass",
    "pass_n": "int(pass IS NOT NULL)",
    "early_downs": "int(down IN (1, 2))",
    "early_passes": "IF(down IN (1, 2), pass, NULL)",
    "red_zone_plays": "int(yardline_100 <= 20)",
    "red_zone_touchdowns": "int(yardline_100 <= 20 AND (pass_touchdown = 1 OR rush_touchdown = 1))",
    "penalties": "penalty",
    "penalty_yards_sum": "penalty_yards",
}
_MEASURE_EXPRS = {
    "plays": "n",
    "epa_per_play": "try_divide(epa_sum, epa_n)",
    "success_rate": "try_divide(successes, success_n)",
    "pass_rate": "try_divide(passes, pass_n)",
    "ed_pass_rate": "try_divide(early_passes, early_downs)",
    "rz_td_rate": "try_divide(red_zone_touchdowns, red_zone_plays)",
    "penalty_rate": "penalties / n",
    "penalty_yds_per_play": "penalty_yards_sum / n",
}


def zero_filled_mean_exprs(value_expr: str, prefix: str) -> list[str]:
    """Return SQL for ``<prefix>l4_mean`` and ``<prefix>l8_mean`` over a team's prior weeks (0 in its first week)."""
    return [
        f"coalesce({trailing_mean_sql(value_expr, TEAM_WINDOW, window_size)}, 0D) AS {prefix}l{window_size}_mean"
        for window_size in (SHORT_GAMES, LONG_GAMES)
    ]


def build_compact_features(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build each metric's 4- and 8-game means over prior weeks, and their difference, per team-week.

    The output contains no nulls.
    """
    regular_season_plays = distinct_plays(
        plays.filter(IS_REGULAR_SEASON).select(
            *PLAY_KEY, *PLAY_CONTEXT_COLUMNS, *PLAY_COLUMNS
        )
    )
    side_metrics = sum_by_team(regular_season_plays, aliases, _SUM_EXPRS).selectExpr(
        *TEAM_WEEK_SIDE_KEY,
        *(f"{sql} AS {name}" for name, sql in _MEASURE_EXPRS.items()),
    )
    team_weeks = pivot_sides(side_metrics, lambda side, name: f"{side}_{name}")
    metrics = non_key_columns(team_weeks, TEAM_WEEK_KEY)
    mean_exprs = [
        sql
        for name in metrics
        for sql in zero_filled_mean_exprs(f"coalesce({name}, 0)", f"{name}_")
    ]
    feature_exprs = [
        sql
        for name in metrics
        for sql in (
            f"{name}_l4_mean",
            f"{name}_l8_mean",
            f"{name}_l4_mean - {name}_l8_mean AS {name}_delta_l4_l8",
        )
    ]
    return team_weeks.selectExpr(*TEAM_WEEK_KEY, *mean_exprs).selectExpr(
        *TEAM_WEEK_KEY, *feature_exprs
    )


def compute_weekly_epa(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute each offence's play count and mean EPA per regular-season week."""
    regular_season_plays = distinct_plays(
        plays.filter(IS_REGULAR_SEASON).select(*PLAY_KEY, *WEEK_KEY, "posteam", "epa")
    )
    sum_exprs = {name: _SUM_EXPRS[name] for name in ("n", "epa_sum", "epa_n")}
    return sum_by_team(
        regular_season_plays, aliases, sum_exprs, sides=["off"]
    ).selectExpr(
        *TEAM_WEEK_KEY,
        "n AS n_plays",
        f"coalesce({_MEASURE_EXPRS['epa_per_play']}, 0D) AS epa_per_play",
    )


def with_rolling_epa(team_weeks: DataFrame) -> DataFrame:
    """Add ``l4_mean`` and ``l8_mean`` of EPA per play over each team's previous weeks."""
    return team_weeks.selectExpr("*", *zero_filled_mean_exprs("epa_per_play", ""))
