"""Queries that calibrate, evaluate and export forecasts from the external forecaster, the market and the play feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.config import DEFAULT_SPLIT, WEEK_KEY
from matchcast.evaluation import metrics
from matchcast.evaluation.audits import PERCENTILES
from matchcast.evaluation.in_game import QUARTER_SQL, label_plays_with_results
from matchcast.features.games import get_decided_games
from matchcast.features.teams import canonicalize_game_teams
from matchcast.functions.numeric import sigmoid
from matchcast.functions.odds import fair_probability, market_probability
from matchcast.models import picks, temperature
from matchcast.models.scores import with_projections
from matchcast.operators.ordering import exact_percentiles
from matchcast.plans import serving
from matchcast.queries.common import forecast_games, read_settled_forecasts
from matchcast.runtime import checkpoint_to_shared_dir, make_unique_path
from matchcast.sources.feeds import Feeds


def _filter_held_out(games: DataFrame) -> DataFrame:
    return games.filter(DEFAULT_SPLIT.is_held_out()).withColumn(
        "split", DEFAULT_SPLIT.label()
    )


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature that best calibrates the external forecaster's logits for each season."""
    return temperature.season_temperatures(
        read_settled_forecasts(Feeds.declared(spark, data_dir))
    )


def weekly_safe_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bounded temperature for each week on season-to-date games, keeping it only if it improves calibration."""
    return temperature.weekly_safe_temperatures(
        read_settled_forecasts(Feeds.declared(spark, data_dir))
    )


def export_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the external forecasts as weekly pick sheets with winner, confidence and a consistency flag."""
    feeds = Feeds.declared(spark, data_dir)
    games = with_projections(
        canonicalize_game_teams(forecast_games(feeds), feeds["team_aliases"])
    )
    return serving.export_picks(
        games, make_unique_path(spark, "pick_sheets"), align_scores=True
    )


def top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most confident picks for each week."""
    feeds = Feeds.declared(spark, data_dir)
    top_picks_df = picks.get_most_confident_picks(
        canonicalize_game_teams(forecast_games(feeds), feeds["team_aliases"])
    )
    return top_picks_df.select(
        *WEEK_KEY, "pick_rank", "game_id", "winner_pred", "confidence"
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-loss, Brier score, AUC and accuracy of the calibrated forecasts per season."""
    games = read_settled_forecasts(Feeds.declared(spark, data_dir))
    metrics_df = metrics.compute_probability_metrics(
        games, ["season"], sigmoid("model_logit")
    )
    return metrics_df.selectExpr("season", "n AS n_games", *metrics.METRICS)


def market_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate moneyline-implied probabilities as a baseline on the validation and test seasons."""
    games = _filter_held_out(
        get_decided_games(Feeds.declared(spark, data_dir)["schedules"])
    )
    # Round so that different moneylines with the same fair probability count as ties in the AUC.
    metrics_df = metrics.compute_probability_metrics(
        games, ["split"], F.round(fair_probability(), 12)
    )
    return metrics_df.selectExpr("split", "n AS n_games", "logloss", "brier", "auc")


def skill_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the market's improvement over the base rate that the forecasts achieve."""
    games = _filter_held_out(read_settled_forecasts(Feeds.declared(spark, data_dir)))
    return metrics.compute_skill_vs_market(
        games, ["split"], sigmoid("model_logit"), market_probability()
    )


def score_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors for home points, away points and margin per split."""
    feeds = Feeds.declared(spark, data_dir)
    games = (
        get_decided_games(feeds["schedules"])
        .withColumn("split", DEFAULT_SPLIT.label())
        .filter("split IS NOT NULL")
    )
    forecasts_df = games.join(feeds["outside_forecasts"], "game_id")
    return metrics.compute_score_errors(
        forecasts_df, ["split"], "home_points", "away_points"
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed home-win rates for the uncalibrated forecasts, in ten bins per season."""
    return metrics.compute_reliability_curve(
        read_settled_forecasts(Feeds.declared(spark, data_dir)),
        ["season"],
        sigmoid("logit"),
    )


def probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five exact percentiles of each week's served probabilities."""
    probabilities_df = forecast_games(Feeds.declared(spark, data_dir)).select(
        *WEEK_KEY, picks.served_probability().alias("p")
    )
    return exact_percentiles(
        checkpoint_to_shared_dir(probabilities_df), WEEK_KEY, "p", PERCENTILES
    ).withColumnRenamed("n", "n_games")


def in_game_probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the feed's play-by-play win probability against final results per season, with an exact AUC."""
    feeds = Feeds.declared(spark, data_dir)
    plays = label_plays_with_results(
        feeds["plays"], feeds["schedules"], feeds["team_aliases"], keep=["season"]
    )
    metrics_df = metrics.compute_probability_metrics(
        plays, ["season"], "wp", label="offence_won"
    )
    return metrics_df.selectExpr("season", "n AS n_plays", *metrics.METRICS)


def approx_in_game_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of the in-game win probability per quarter, pooled across all seasons.

    An approximation would suffice, but the block-wise AUC is exact and costs little more than a histogram.
    """
    feeds = Feeds.declared(spark, data_dir)
    plays_with_clock = feeds["plays"].filter("game_seconds_remaining IS NOT NULL")
    plays = label_plays_with_results(
        plays_with_clock, feeds["schedules"], feeds["team_aliases"], keep=[QUARTER_SQL]
    )
    metrics_df = metrics.compute_probability_metrics(
        plays, ["quarter"], "wp", label="offence_won"
    )
    return metrics_df.selectExpr("quarter", "n_won", "n - n_won AS n_lost", "auc")
