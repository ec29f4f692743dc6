"""Game and team queries derived from the schedule."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from matchcast.config import DEFAULT_SPLIT, WEEK_KEY
from matchcast.evaluation import audits
from matchcast.features import games, schedule, vocabulary
from matchcast.features.teams import canonicalize_team_codes
from matchcast.functions.dates import iso_date, kickoff_hour
from matchcast.operators import one_hot
from matchcast.operators.holdout import with_holdout
from matchcast.operators.sides import unpivot_sides
from matchcast.plans import features
from matchcast.queries.common import read_canonical_games
from matchcast.runtime import make_unique_path, written
from matchcast.sources.feeds import Feeds


def games_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled, encoded table of regular-season games, excluding ties."""
    output_dir = make_unique_path(spark, "games_core")
    return features.write_games_core(
        Feeds(spark, data_dir), f"{output_dir}/games", f"{output_dir}/vocabularies"
    ).select(
        "game_id",
        *WEEK_KEY,
        *vocabulary.TOKEN_COLUMNS,
        *vocabulary.INDEX_COLUMNS,
        "rest_diff",
        "is_div",
        "is_prime",
        *games.MEDIAN_IMPUTED_COLUMNS,
        *games.VENUE_COLUMNS,
        "y_home",
        "home_score",
        "away_score",
        "margin",
        "total_points",
    )


def game_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's date, kickoff hour, and flags for prime time, rain, snow and altitude."""
    feeds = Feeds.declared(spark, data_dir)
    games_df = canonicalize_team_codes(
        feeds["schedules"], feeds["team_aliases"], "home_team"
    )
    return games.with_weather_and_altitude(games_df, feeds["teams"]).select(
        "game_id",
        iso_date("gameday").alias("game_date"),
        kickoff_hour("gametime").alias("kickoff_hour"),
        games.is_prime_time().alias("is_prime"),
        "precip",
        "snow",
        "altitude_flag",
    )


def venue_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode roof and surface in long format, with one row per game and observed category."""
    venues_df = games.with_venue_categories(
        games.modelled_games(Feeds.declared(spark, data_dir)["schedules"])
    )
    return one_hot.one_hot_encode_long(venues_df, "game_id", games.VENUE_COLUMNS)


def id_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the team, quarterback and coach vocabularies as JSON and return the reloaded indices."""
    games_df = read_canonical_games(Feeds.declared(spark, data_dir))
    return features.write_vocabularies(
        games_df, make_unique_path(spark, "vocabularies")
    )


def encode_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the live season's team, quarterback and coach IDs with vocabularies saved from earlier seasons."""
    games_df = read_canonical_games(Feeds.declared(spark, data_dir))
    live_season = DEFAULT_SPLIT.live
    vocab_df = features.write_vocabularies(
        games_df.filter(f"season < {live_season}"),
        make_unique_path(spark, "vocabularies"),
    )
    encoded_df = vocabulary.encode_games(
        games_df.filter(f"season >= {live_season}"), vocab_df
    )
    return encoded_df.select("game_id", *vocabulary.INDEX_COLUMNS)


def backfill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each side's missing quarterback and coach with the team's last known values, then encode them."""
    games_df = read_canonical_games(Feeds.declared(spark, data_dir))
    vocab_df = written(vocabulary.build_vocabularies(games_df))
    columns = ["team", "qb_id", "coach", "qb_id_filled", "coach_filled"]
    sides_df = unpivot_sides(
        schedule.with_backfilled_personnel(games_df), ["game_id"], columns
    )
    for domain in ("qb", "coach"):
        sides_df = vocabulary.encode(
            sides_df, vocab_df, domain, *vocabulary.DOMAINS[domain]
        )
    return sides_df.withColumnRenamed("qb_id_filled", "qb_filled")


def rest_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rest days, short weeks, byes and time-zone travel per team and week."""
    return features.write_rest_travel(
        Feeds(spark, data_dir), make_unique_path(spark, "rest_travel")
    )


def win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win rate before every week: all-time and over its last 4 and 8 games."""
    return schedule.win_rates(
        features.read_regular_season(Feeds.declared(spark, data_dir))
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 20% calibration holdout, stratified by the home-win label."""
    decided_df = games.get_decided_games(
        Feeds.declared(spark, data_dir)["schedules"]
    ).select("game_id", "season", "y_home")
    flagged_df = with_holdout(decided_df, ["y_home"], Fraction(1, 5))
    return flagged_df.selectExpr(*decided_df.columns, "int(in_holdout) AS in_holdout")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regular-season games by season and label: home win, tie, home loss or not yet known."""
    return audits.label_counts(
        games.with_outcomes(
            games.filter_season_type(Feeds.declared(spark, data_dir)["schedules"])
        )
    )
