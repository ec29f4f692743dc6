"""Reshape between one row per game and one row per side (home or away) of a game."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchcast.config import SIDES, WEEK_KEY
from matchcast.operators.columns import non_key_columns
from matchcast.operators.lookups import skew_safe_left_join


def unpivot_sides(
    games_df: DataFrame,
    shared: Sequence[str],
    side_columns: Sequence[str],
    opponent_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each game into two rows, identified by ``side``.

    ``side_columns`` are read from that side's ``home_`` or ``away_`` columns. ``opponent_columns`` are read from
    the other side's and prefixed with ``opp_``. ``shared`` lists SQL expressions included in both rows.
    """

    def build_side_struct(side: str, opponent: str) -> str:
        fields = [f"{side}_{name} AS {name}" for name in side_columns] + [
            f"{opponent}_{name} AS opp_{name}" for name in opponent_columns
        ]
        return f"struct('{side}' AS side, {', '.join(fields)})"

    return games_df.selectExpr(
        *shared,
        f"inline(array({build_side_struct('home', 'away')}, {build_side_struct('away', 'home')}))",
    )


def join_sides(
    games_df: DataFrame,
    lookup_df: DataFrame,
    entity: str = "team",
    shared: Sequence[str] = WEEK_KEY,
) -> DataFrame:
    """Left-join ``lookup_df`` to both sides of each game, prefixing its columns with ``home_`` and ``away_``.

    ``lookup_df`` must be unique on ``shared`` and ``entity``, so that the joins preserve one row per game.
    """
    value_columns = non_key_columns(lookup_df, shared)
    for side in SIDES:
        prefixed_df = lookup_df.withColumnsRenamed(
            {name: f"{side}_{name}" for name in value_columns}
        )
        games_df = skew_safe_left_join(
            games_df, prefixed_df, [*shared, f"{side}_{entity}"]
        )
    return games_df


def prefix_home_away(names: Sequence[str]) -> list[str]:
    """Return all names prefixed with ``home_``, followed by all names prefixed with ``away_``."""
    return [f"{side}_{name}" for side in SIDES for name in names]
