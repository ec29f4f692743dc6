"""Queries for odds, betting lines and blending the external forecast with the market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.config import DEFAULT_SPLIT, WEEK_KEY
from matchcast.features.games import BETTING_LINE_COLUMNS, get_decided_games
from matchcast.features.teams import canonicalize_game_teams
from matchcast.functions import odds as probabilities
from matchcast.functions.numeric import clip, logit, sigmoid
from matchcast.market import lines, odds, overlays
from matchcast.market.blend import (
    HAS_MONEYLINES,
    DEFAULT_BLEND,
    MIN_CAP,
    Blend,
    fit_market_calibration,
    with_served_blend,
    with_stacked_probability,
)
from matchcast.models.picks import served_probability
from matchcast.plans import maintenance, serving, training
from matchcast.queries.common import (
    AS_OF_DATE,
    forecast_games,
    create_bundle,
    read_external_logits,
    read_settled_forecasts,
)
from matchcast.runtime import make_unique_path
from matchcast.sources.feeds import Feeds


def odds_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each odds snapshot to both moneylines, the home spread and the total, and drop duplicates."""
    return odds.flatten_snapshots(
        Feeds.declared(spark, data_dir)["odds_events"]
    ).distinct()


def slate_odds_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's odds API search window and the number of events in it."""
    feeds = Feeds.declared(spark, data_dir)
    return lines.with_event_counts(
        lines.build_search_windows(feeds["schedules"], AS_OF_DATE), feeds["odds_events"]
    )


def attach_market_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's betting lines from the schedule, filling nulls from the matching odds event."""
    feeds = Feeds(spark, data_dir)
    games_path = make_unique_path(spark, "games")
    maintenance.store_games(feeds["schedules"], games_path)
    return maintenance.merge_market_lines(feeds, games_path, AS_OF_DATE).select(
        "game_id", "event_id", *BETTING_LINE_COLUMNS, "n_filled"
    )


def market_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's fair home-win probability and logit from the moneylines, falling back to the spread."""
    source_sql = f"CASE WHEN {HAS_MONEYLINES} THEN 'moneyline' WHEN spread_line IS NOT NULL THEN 'spread' ELSE 'none' END"
    return (
        Feeds.declared(spark, data_dir)["schedules"]
        .select(
            "game_id",
            F.expr(f"{source_sql} AS source"),
            probabilities.implied_probability("home_moneyline").alias("p_home_raw"),
            probabilities.implied_probability("away_moneyline").alias("p_away_raw"),
            probabilities.overround().alias("overround"),
            probabilities.market_probability().alias("p_market"),
        )
        .withColumn("market_logit", logit("p_market"))
        .withColumn("capped_logit", clip("market_logit", -MIN_CAP, MIN_CAP))
    )


def bookmaker_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast accuracy and margin of each bookmaker's closing moneylines."""
    feeds = Feeds.declared(spark, data_dir)
    snapshots_df = feeds["odds_events"]
    games_df = lines.with_matched_event(
        feeds["schedules"],
        snapshots_df,
        feeds["teams"],
        feeds["team_aliases"],
        AS_OF_DATE,
    )
    return lines.bookmaker_accuracy(games_df, snapshots_df)


def calibrate_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit market orientation and calibration on the validation season and apply them to validation and test games."""
    games_df = get_decided_games(Feeds.declared(spark, data_dir)["schedules"]).filter(
        HAS_MONEYLINES
    )
    calibration = fit_market_calibration(
        games_df.filter(f"season = {DEFAULT_SPLIT.valid}")
    )
    return (
        games_df.filter(DEFAULT_SPLIT.is_held_out())
        .withColumn("fair", probabilities.fair_probability())
        .select(
            "game_id",
            "season",
            *(
                F.lit(getattr(calibration, name)).alias(name)
                for name in ("flipped", "platt_a", "platt_b")
            ),
            calibration.oriented("fair").alias("p_market"),
            sigmoid(calibration.market_logit("fair")).alias("p_market_cal"),
        )
    )


def fit_market_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the blend of external forecast and market on the validation season and return its saved parameters."""
    feeds = Feeds.declared(spark, data_dir)
    return training.fit_market_blend(
        feeds["schedules"], read_external_logits(feeds), create_bundle(spark)
    ).as_table(spark)


def season_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend, apply it to the test season and export each week's overlays."""
    feeds = Feeds.declared(spark, data_dir)
    games_df = read_settled_forecasts(feeds).filter(HAS_MONEYLINES)
    blend = training.fit_market_blend(
        feeds["schedules"], read_external_logits(feeds), create_bundle(spark)
    )
    test_df = canonicalize_game_teams(
        games_df.filter(f"season = {DEFAULT_SPLIT.test}"), feeds["team_aliases"]
    )
    return serving.export_season_overlays(
        test_df, blend, make_unique_path(spark, "overlay_sheets")
    )


def _get_served_forecasts(feeds: Feeds, blend: Blend) -> DataFrame:
    return with_served_blend(
        forecast_games(feeds).withColumn("p_home_model", served_probability()), blend
    )


def apply_saved_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend every forecast with the market using the default blend, reloaded from its JSON file."""
    bundle = create_bundle(spark)
    bundle.save_blend(DEFAULT_BLEND)
    blended_df = _get_served_forecasts(Feeds.declared(spark, data_dir), bundle.blend())
    return blended_df.select(
        "game_id",
        *WEEK_KEY,
        "p_home_model",
        "p_market_cal",
        "p_meta",
        "p_final",
        "edge",
    )


def top_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's ten largest edges within the overlay guardrails, using the default blend's stacked probability."""
    top_overlays_df = overlays.get_top_overlays(
        with_stacked_probability(
            forecast_games(Feeds.declared(spark, data_dir)), DEFAULT_BLEND
        )
    )
    return top_overlays_df.select(
        "season",
        "edge_rank",
        "game_id",
        "week",
        "p_market_cal",
        "p_model",
        "p_meta",
        "edge",
    )


def overlay_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual and market-implied win rates of the sides favoured by overlays, per season."""
    return overlays.summarize_overlay_results(
        _get_served_forecasts(Feeds.declared(spark, data_dir), DEFAULT_BLEND)
    )
