"""Shared inputs and helpers for the built-in queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchcast.features.games import get_decided_games, modelled_games
from matchcast.features.teams import canonicalize_game_teams
from matchcast.models.bundle import Bundle
from matchcast.models.outside import calibrate_valid_forecasts
from matchcast.plans.workflow import Workflow
from matchcast.runtime import make_unique_path
from matchcast.sources.feeds import Feeds

# Fixed as-of date, so query results do not depend on when they are run.
AS_OF_DATE = dt.date(2025, 11, 5)


def read_canonical_games(feeds: Feeds) -> DataFrame:
    """Return played and unplayed regular-season games, excluding ties, with canonical teams."""
    return canonicalize_game_teams(
        modelled_games(feeds["schedules"]), feeds["team_aliases"]
    )


def read_external_logits(feeds: Feeds) -> DataFrame:
    return calibrate_valid_forecasts(feeds["outside_forecasts"])


def forecast_games(feeds: Feeds) -> DataFrame:
    """Return played and unplayed games of any type that have a finite external forecast."""
    return feeds["schedules"].join(read_external_logits(feeds), "game_id")


def read_settled_forecasts(feeds: Feeds) -> DataFrame:
    """Return regular-season games that have a winner and a finite external forecast."""
    return get_decided_games(forecast_games(feeds))


def create_bundle(spark: SparkSession) -> Bundle:
    return Bundle(spark, make_unique_path(spark, "models"))


def create_workflow(
    spark: SparkSession,
    data_dir: str,
    packed: bool = False,
    with_lines: bool = False,
    by_week: bool = False,
) -> Workflow:
    """Create a workflow in a new directory, with optional features disabled by default."""
    options = {"packed": packed, "with_lines": with_lines, "by_week": by_week}
    return Workflow(
        Feeds(spark, data_dir),
        make_unique_path(spark, "workflow"),
        today=AS_OF_DATE,
        **options
    )
