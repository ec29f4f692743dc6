"""Unweighted means over all teams, joined to each team's row.

A season or a week would be a huge window partition, so means are aggregated and joined back instead.
The aggregates have at most one row per calendar week regardless of the number of teams, so they are safe to broadcast.
Each function takes SQL expressions and adds their means as one array column, in the same order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.config import WEEK_KEY

LeagueMeansFn = Callable[[DataFrame, Sequence[str], str], DataFrame]


def _with_group_means(
    df: DataFrame, keys: list[str], values: Sequence[str], name: str
) -> DataFrame:
    means_col = F.expr(
        "array(" + ", ".join(f"avg({value})" for value in values) + f") AS {name}"
    )
    return df.join(F.broadcast(df.groupBy(*keys).agg(means_col)), keys, "left")


def with_week_means(df: DataFrame, values: Sequence[str], name: str) -> DataFrame:
    return _with_group_means(df, WEEK_KEY, values, name)


def with_season_means(df: DataFrame, values: Sequence[str], name: str) -> DataFrame:
    """Add means over the row's whole season, including later weeks."""
    return _with_group_means(df, ["season"], values, name)


def with_pregame_means(df: DataFrame, values: Sequence[str], name: str) -> DataFrame:
    """Add means over the season's strictly earlier weeks, falling back to the previous season if they have no value."""
    values_sql = ", ".join(f"double({value})" for value in values)
    weekly_df = (
        df.selectExpr(
            *WEEK_KEY, f"posexplode(array({values_sql})) AS (position, value)"
        )
        .groupBy(*WEEK_KEY, "position")
        .agg(F.expr("sum(value) AS total"), F.expr("count(value) AS n"))
    )
    # Put each week in its own season's window partition and in the next season's, where it sorts before that season.
    exploded_df = weekly_df.selectExpr(
        "*", "explode(array(season, season + 1)) AS listed_under"
    )
    prior_weeks_window = (
        "OVER (PARTITION BY listed_under, position ORDER BY season, week "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )

    def prior_mean_sql(condition: str) -> str:
        return f"try_divide(sum(IF({condition}, total, NULL)) {prior_weeks_window}, sum(IF({condition}, n, NULL)) {prior_weeks_window})"

    mean_sql = f"coalesce({prior_mean_sql('season = listed_under')}, {prior_mean_sql('season < listed_under')})"
    means_df = (
        exploded_df.selectExpr(
            *WEEK_KEY, "listed_under", "position", f"{mean_sql} AS mean"
        )
        .filter("season = listed_under")
        .groupBy(*WEEK_KEY)
        .agg(F.expr(f"sort_array(collect_list(struct(position, mean))).mean AS {name}"))
    )
    return df.join(F.broadcast(means_df), WEEK_KEY, "left")
