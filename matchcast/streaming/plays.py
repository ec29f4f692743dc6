"""Streaming jobs that consume the play feed. Results are independent of arrival order and micro-batch boundaries.

An ``arrivals`` table stores deduplicated plays, projected to the columns that the job needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchcast.config import GAME_WEEK_SQL, PERIOD_COL, TEAM_WEEK_KEY, WEEK_KEY
from matchcast.features.plays import (
    CLOCK_COL,
    GAME_BLOCK_KEY,
    IS_SCRIMMAGE,
    PLAY_FLAGS,
    PLAY_KEY,
    distinct_plays,
    split_duplicate_candidates,
    timed_plays,
)
from matchcast.features.team_weeks import RATES, per_play_expr
from matchcast.features.teams import canonicalize_team_codes
from matchcast.runtime import cached, cluster_for_write, with_small_splits, scratch
from matchcast.sources.versioned import VersionedTable
from matchcast.streaming.sink import (
    Sink,
    cluster_by_period,
    by_week,
    refresh_summary,
    with_first_seen_period,
)

_SCOREBOARD_COLUMNS = {
    "home_score": "total_home_score",
    "away_score": "total_away_score",
    "seconds_remaining": CLOCK_COL,
}


def ingest_plays(plays: DataFrame, sink: Sink) -> StreamingQuery:
    """Ingest each play exactly once into the ``plays`` table, partitioned by season."""
    plays_table = sink.table("plays", "season")

    def process_batch(batch_df: DataFrame) -> None:
        with scratch(sink.spark, "play_landing"):
            duplicate_candidates_df, unique_df = split_duplicate_candidates(
                with_small_splits(batch_df)
            )
            deduplicated_df = cluster_for_write(
                distinct_plays(duplicate_candidates_df),
                WEEK_KEY,
                "game_id",
                F.col("play_block"),
            ).drop("play_block")
            plays_table.insert_missing(deduplicated_df.unionByName(unique_df), PLAY_KEY)

    return sink.start(plays, process_batch)


def _write_deduplicated_plays(arrivals_table: VersionedTable, plays: DataFrame) -> None:
    """Deduplicate and insert new plays, spreading skewed games across write tasks by play block."""
    clustered_df = cluster_by_period(
        distinct_plays(plays), "game_id", F.col("play_block")
    )
    arrivals_table.insert_missing(clustered_df.drop("play_block"), PLAY_KEY)


def keep_team_week_totals(
    plays: DataFrame, aliases: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain the ``team_weeks`` table: each offence's weekly play counts, efficiency and turnovers."""
    arrivals_table = sink.table("arrivals")
    team_weeks_table = sink.table("team_weeks")
    rates = {name: RATES[name] for name in ("pass_epa_pp", "rush_epa_pp", "off_sr")}
    sum_exprs = {
        total: per_play_expr(total) for rate in rates.values() for total in rate.totals
    } | {"turnovers": "turnovers"}

    def aggregate_team_weeks(arrivals_df: DataFrame) -> DataFrame:
        totals_df = (
            arrivals_df.selectExpr("*", "1 - is_pass AS is_run")
            .groupBy(*TEAM_WEEK_KEY)
            .agg(
                *(
                    F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                    for name, expr in sum_exprs.items()
                )
            )
        )
        output_exprs = [
            "n_pass",
            "n_run",
            *(f"{rate.sql} AS {name}" for name, rate in rates.items()),
            "turnovers",
        ]
        return by_week(totals_df.selectExpr(*TEAM_WEEK_KEY, *output_exprs), "team")

    def process_batch(batch_df: DataFrame) -> None:
        _write_deduplicated_plays(arrivals_table, batch_df)
        refresh_summary(
            team_weeks_table,
            arrivals_table,
            batch_df,
            TEAM_WEEK_KEY,
            aggregate_team_weeks,
        )

    scrimmage_df = plays.filter(f"{IS_SCRIMMAGE} AND posteam IS NOT NULL").selectExpr(
        *PLAY_KEY,
        *WEEK_KEY,
        "posteam AS team",
        "epa",
        "success",
        f"int({PLAY_FLAGS['is_pass']}) AS is_pass",
        "coalesce(interception, 0) + coalesce(fumble_lost, 0) AS turnovers",
        f"{GAME_WEEK_SQL} AS {PERIOD_COL}",
    )
    return sink.start(
        canonicalize_team_codes(scrimmage_df, aliases, "team"), process_batch
    )


def maintain_scoreboard(plays: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the ``scoreboard`` table: the latest non-null scores and clock for each game.

    Each value is stored with its source play id, so a late-arriving earlier play cannot overwrite it.
    """
    scoreboard_table = sink.table("scoreboard")
    period_index = sink.table("games", None)
    agg_exprs = ["max(last_play_id) AS last_play_id"]
    for name in _SCOREBOARD_COLUMNS:
        agg_exprs += [
            f"max_by({name}, {name}_play) AS {name}",
            f"max({name}_play) AS {name}_play",
        ]

    def get_latest_scores(scores_df: DataFrame) -> DataFrame:
        return cluster_by_period(
            scores_df.groupBy("game_id", PERIOD_COL).agg(*map(F.expr, agg_exprs)),
            "game_id",
        )

    def process_batch(batch_df: DataFrame) -> None:
        weekly_df = batch_df.groupBy("game_id", *WEEK_KEY).agg(*map(F.expr, agg_exprs))
        with cached(weekly_df), cached(
            get_latest_scores(
                with_first_seen_period(
                    weekly_df, period_index, "game_id", GAME_WEEK_SQL
                )
            )
        ) as updates_df:
            scoreboard_table.merge(
                updates_df,
                lambda existing_df: get_latest_scores(
                    existing_df.unionByName(updates_df)
                ),
            )

    scores_df = plays.selectExpr(
        "game_id",
        *WEEK_KEY,
        "play_id AS last_play_id",
        *(f"{source} AS {name}" for name, source in _SCOREBOARD_COLUMNS.items()),
        *(
            f"IF({source} IS NULL, NULL, play_id) AS {name}_play"
            for name, source in _SCOREBOARD_COLUMNS.items()
        ),
    )
    return sink.start(scores_df, process_batch)


def keep_game_tempo(plays: DataFrame, aliases: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the ``tempo`` table: each offence's clock usage per game.

    A late-arriving play also changes the elapsed seconds of the next play, so the whole game is recomputed.
    """
    arrivals_table = sink.table("arrivals")
    tempo_table = sink.table("tempo")
    period_index = sink.table("games", None)

    def aggregate_tempo(arrivals_df: DataFrame) -> DataFrame:
        drives_df = (
            timed_plays(arrivals_df)
            .groupBy(*GAME_BLOCK_KEY, PERIOD_COL, "team", "drive")
            .agg(F.expr("count(*) AS n_plays"), F.expr("sum(play_sec) AS play_sec"))
            .filter("team IS NOT NULL")
        )
        agg_exprs = (
            "sum(n_plays) AS n_plays",
            "sum(play_sec) AS play_sec",
            "count(DISTINCT drive) AS drive_count",
        )
        totals_df = (
            canonicalize_team_codes(drives_df, aliases, "team")
            .groupBy("game_id", PERIOD_COL, "team")
            .agg(*map(F.expr, agg_exprs))
        )
        return cluster_by_period(
            totals_df.selectExpr(
                "*", "try_divide(60 * n_plays, play_sec) AS tempo_pace"
            ),
            "game_id",
        )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            with_first_seen_period(
                batch_df, period_index, "game_id", GAME_WEEK_SQL
            ).drop(*WEEK_KEY)
        ) as plays_df:
            _write_deduplicated_plays(arrivals_table, plays_df)
            refresh_summary(
                tempo_table, arrivals_table, plays_df, ["game_id"], aggregate_tempo
            )

    scrimmage_df = plays.filter(IS_SCRIMMAGE).selectExpr(
        *PLAY_KEY, *WEEK_KEY, "posteam AS team", "drive", CLOCK_COL
    )
    return sink.start(scrimmage_df, process_batch)
