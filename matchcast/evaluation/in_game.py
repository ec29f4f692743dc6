"""Evaluation of the feed's in-game win probability against final results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchcast.config import SIDES
from matchcast.features.games import get_decided_games
from matchcast.features.plays import PLAY_KEY, distinct_plays
from matchcast.features.teams import get_codes_by_team, canonicalize_game_teams
from matchcast.functions.text import code
from matchcast.operators.sides import join_sides

QUARTER_SQL = """CASE WHEN game_seconds_remaining > 2700 THEN 1 WHEN game_seconds_remaining > 1800 THEN 2
                  WHEN game_seconds_remaining > 900 THEN 3 ELSE 4 END AS quarter"""


def label_plays_with_results(
    plays: DataFrame, schedules: DataFrame, aliases: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return deduplicated plays from decided games with ``wp``, the SQL expressions in ``keep`` and ``offence_won``.

    Plays are dropped unless the offence matches exactly one of the game's two teams. Team aliases are attached to each
    game as arrays, so the plays are scanned once and ``game_id`` is their only join key.
    """
    results_df = canonicalize_game_teams(get_decided_games(schedules), aliases).filter(
        "home_team <> away_team"
    )
    results_with_codes = join_sides(
        results_df, get_codes_by_team(aliases), shared=[]
    ).selectExpr(
        "game_id",
        "y_home",
        *(
            f"coalesce({side}_codes, array({side}_team)) AS {side}_codes"
            for side in SIDES
        ),
    )
    offence_won_sql = """CASE WHEN array_contains(home_codes, code) THEN y_home
                  WHEN array_contains(away_codes, code) THEN 1 - y_home END"""
    plays_with_wp = plays.filter("wp IS NOT NULL AND posteam IS NOT NULL").withColumn(
        "code", code("posteam")
    )
    labelled_df = plays_with_wp.join(results_with_codes, "game_id").selectExpr(
        *PLAY_KEY, "wp", *keep, f"{offence_won_sql} AS offence_won"
    )
    return distinct_plays(labelled_df).filter("offence_won IS NOT NULL")
