"""Streaming queries. Each processes all available input, then returns a result read from its sink table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.config import WEEK_KEY
from matchcast.features.teams import canonicalize_game_teams
from matchcast.functions.dates import iso_date, to_utc_date
from matchcast.market.blend import DEFAULT_BLEND
from matchcast.queries.common import forecast_games
from matchcast.runtime import make_unique_path
from matchcast.sources.feeds import Feeds
from matchcast.streaming import injuries, odds, plays
from matchcast.streaming.sink import Sink

LATE_AFTER_DAYS = 2


def _create_feeds_and_sink(spark: SparkSession, data_dir: str) -> tuple[Feeds, Sink]:
    return Feeds.declared(spark, data_dir), Sink(
        spark, make_unique_path(spark, "stream")
    )


def stream_play_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each play exactly once, then count plays, games and late-arriving plays per week."""
    feeds, sink = _create_feeds_and_sink(spark, data_dir)
    plays.ingest_plays(feeds.stream("plays"), sink).awaitTermination()
    daily_counts_df = (
        sink.read("plays")
        .groupBy(
            *WEEK_KEY,
            "game_id",
            "game_date",
            to_utc_date("published_at").alias("published_on")
        )
        .agg(F.expr("count(*) AS n"), F.expr("max(published_at) AS published_at"))
    )
    is_late = F.datediff("published_on", iso_date("game_date")) > LATE_AFTER_DAYS
    return daily_counts_df.groupBy(*WEEK_KEY).agg(
        F.expr("sum(n) AS n_plays"),
        F.expr("count(DISTINCT game_id) AS n_games"),
        F.sum(F.when(is_late, F.col("n")).otherwise(0)).alias("n_late"),
        F.expr("max(published_at) AS last_published_at"),
    )


def stream_team_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each offence's weekly totals as plays arrive."""
    feeds, sink = _create_feeds_and_sink(spark, data_dir)
    plays.keep_team_week_totals(
        feeds.stream("plays"), feeds["team_aliases"], sink
    ).awaitTermination()
    return sink.read("team_weeks")


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each game's latest score from plays that may arrive out of order."""
    feeds, sink = _create_feeds_and_sink(spark, data_dir)
    plays.maintain_scoreboard(feeds.stream("plays"), sink).awaitTermination()
    return sink.read("scoreboard").select(
        "game_id", "last_play_id", "home_score", "away_score", "seconds_remaining"
    )


def stream_team_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each offence's clock usage per game, correcting it for late-arriving plays."""
    feeds, sink = _create_feeds_and_sink(spark, data_dir)
    plays.keep_game_tempo(
        feeds.stream("plays"), feeds["team_aliases"], sink
    ).awaitTermination()
    return sink.read("tempo")


def stream_injury_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each team's current absences as injury reports list and clear players."""
    feeds, sink = _create_feeds_and_sink(spark, data_dir)
    injuries.keep_injury_board(
        feeds.stream("injuries"), feeds["team_aliases"], sink
    ).awaitTermination()
    return sink.read("board")


def stream_latest_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest betting lines for each fixture from a stream of odds snapshots."""
    feeds, sink = _create_feeds_and_sink(spark, data_dir)
    odds.maintain_latest_odds(feeds.stream("odds_events"), sink).awaitTermination()
    return sink.read("lines")


def stream_edge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each pre-game quote at which the external forecast falls within the overlay guardrails."""
    feeds, sink = _create_feeds_and_sink(spark, data_dir)
    games_df = canonicalize_game_teams(forecast_games(feeds), feeds["team_aliases"])
    odds.emit_edge_alerts(
        feeds.stream("odds_events"), games_df, feeds["teams"], DEFAULT_BLEND, sink
    ).awaitTermination()
    return sink.read("alerts").drop("season")
