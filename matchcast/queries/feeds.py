"""Queries that ingest, parse and audit the feeds."""

from pyspark.sql import DataFrame, SparkSession

from matchcast.evaluation import audits
from matchcast.plans import ingest
from matchcast.runtime import make_unique_path
from matchcast.sources.feeds import Feeds
from matchcast.sources.odds_responses import with_quote_counts
from matchcast.sources.tables import read_table, union_by_name


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, data type and null rate of every column in the four main raw feeds."""
    feed_names = ("schedules", "plays", "injuries", "teams")
    return union_by_name(
        [
            audits.profile_table(read_table(spark, f"{data_dir}/{name}.parquet"), name)
            for name in feed_names
        ]
    )


def raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land schedules, plays and injuries partitioned by season, and summarize each season's rows, weeks and dates."""
    return ingest.land_feeds(Feeds(spark, data_dir), make_unique_path(spark, "raw"))


def injury_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the teams' injury CSV files into one typed table, handling renamed, reordered and missing columns."""
    return ingest.read_injury_files(Feeds(spark, data_dir))


def odds_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw odds API responses into events, with one row for each failed, malformed or empty response."""
    events_df = ingest.ingest_odds_responses(
        Feeds(spark, data_dir), make_unique_path(spark, "odds_events")
    )
    return with_quote_counts(events_df).drop("fetched_at")


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each season's split and its game counts by result, betting line coverage and play coverage."""
    feeds = Feeds.declared(spark, data_dir)
    return audits.summarize_season_coverage(feeds["schedules"], feeds["plays"])


def feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight data quality checks on keys, join cardinalities and values, reporting checked and failed counts."""
    feeds = Feeds(spark, data_dir)
    return audits.validate_feeds(
        feeds.read("schedules", required=("home_score", "away_score")),
        feeds["plays"],
        feeds["teams"],
        feeds["team_aliases"],
        feeds.read("outside_forecasts", required=("home_points", "away_points")),
    )


def final_scores_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each game's final score from the plays and reconcile it with the schedule."""
    feeds = Feeds.declared(spark, data_dir)
    return audits.reconcile_scores(feeds["schedules"], feeds["plays"])


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of EPA, win probability and yardage per season."""
    measure_columns = ("epa", "wp", "yards_gained", "air_yards")
    return audits.compute_measure_quantiles(
        Feeds.declared(spark, data_dir)["plays"], measure_columns
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of games, teams, passers and drives, per season and overall."""
    feeds = Feeds.declared(spark, data_dir)
    return audits.estimate_feed_cardinality(feeds["plays"], feeds["team_aliases"])
