"""Queries that train, backtest and serve the library's own models."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchcast.config import DEFAULT_SPLIT, WEEK_KEY
from matchcast.evaluation import backtest
from matchcast.evaluation.metrics import compute_skill_vs_market
from matchcast.features.games import BETTING_LINE_COLUMNS, get_decided_games
from matchcast.functions.numeric import sigmoid
from matchcast.functions.odds import market_probability
from matchcast.market.blend import HAS_MONEYLINES, DEFAULT_BLEND
from matchcast.models.bundle import Bundle
from matchcast.models.strengths import fit_strengths
from matchcast.plans import features, serving, training
from matchcast.plans.pricing import price_slate
from matchcast.plans.review import review_season
from matchcast.queries.common import (
    AS_OF_DATE,
    read_canonical_games,
    create_bundle,
    create_workflow,
)
from matchcast.queries.matchups import EPA_FORM, SUMMARY_FEATURES, games_with_epa_form
from matchcast.runtime import make_unique_path, written
from matchcast.sources.feeds import Feeds

_MODEL_QUERY_NAMES = ("train_score_models", "train_win_classifier")


def fit_feature_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation values and scaling parameters for the game, home and away features on the training seasons."""
    return create_workflow(spark, data_dir, packed=True).result("fit_feature_scalers")


def train_score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two ridge regressions on all scaled features and return each game's predicted scores."""
    return create_workflow(spark, data_dir, packed=True).result("train_score_models")


def train_win_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-game features only and return calibrated home-win probabilities for validation and test games."""
    return training.train_win_classifier(
        features.pregame_rows(Feeds(spark, data_dir)), create_bundle(spark)
    )


def train_joint_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model on all pre-game features, entity IDs and context gates, and return each game's logit components."""
    features_df = written(features.pregame_rows(Feeds(spark, data_dir), full=True))
    return training.train_joint_win_model(features_df, create_bundle(spark))


def select_by_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a win model on EPA form by reducing regularization until validation log-loss stops improving."""
    games_df = games_with_epa_form(Feeds.declared(spark, data_dir))
    return training.select_win_penalty(games_df, EPA_FORM, create_bundle(spark))


def paired_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the win odds multiplier for each team, quarterback and coach, and for home advantage."""
    train_df = get_decided_games(
        read_canonical_games(Feeds.declared(spark, data_dir))
    ).filter(DEFAULT_SPLIT.is_train())
    return fit_strengths(train_df).selectExpr(
        "domain", "token", "n_games", "exp(weight) AS odds_factor"
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each season with a model trained on all earlier seasons, and return per-season and mean metrics."""
    return backtest.season_backtest(features.pregame_rows(Feeds(spark, data_dir)))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each week of the test season under a model trained and calibrated on earlier games."""
    return backtest.weekly_backtest(
        features.pregame_rows(Feeds(spark, data_dir)), DEFAULT_SPLIT.test
    )


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's scores from pre-game features, using models trained on earlier seasons."""
    features_df = features.pregame_rows(
        Feeds(spark, data_dir), full=True, needed=SUMMARY_FEATURES
    )
    return backtest.run_score_backtest(features_df, SUMMARY_FEATURES)


def _compute_calibrated_logits(feeds: Feeds, bundle: Bundle) -> DataFrame:
    return training.calibrated_logits(
        training.train_win_classifier(features.pregame_rows(feeds), bundle)
    )


def win_model_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win model's improvement over the base rate as a fraction of the market's improvement."""
    feeds = Feeds(spark, data_dir)
    games_df = get_decided_games(feeds["schedules"]).join(
        _compute_calibrated_logits(feeds, create_bundle(spark)), "game_id"
    )
    games_with_split_df = games_df.withColumn("split", DEFAULT_SPLIT.label())
    return compute_skill_vs_market(
        games_with_split_df, ["split"], sigmoid("model_logit"), market_probability()
    )


def win_model_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the library's win model with the market for the test season and export the overlays."""
    feeds = Feeds(spark, data_dir)
    bundle = create_bundle(spark)
    games_df = read_canonical_games(feeds)
    logits_df = _compute_calibrated_logits(feeds, bundle)
    blend = training.fit_market_blend(games_df, logits_df, bundle)
    test_df = games_df.filter(
        f"season = {DEFAULT_SPLIT.test} AND {HAS_MONEYLINES}"
    ).join(logits_df, "game_id")
    return serving.export_season_overlays(
        test_df, blend, make_unique_path(spark, "overlay_sheets")
    )


def predict_week_pure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then return model-only picks for every week of the live season."""
    return create_workflow(spark, data_dir, packed=True, by_week=True).result(
        "predict_week_pure"
    )


def predict_week_blended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend live-season predictions with the market using the default blend, and export overlays by week."""
    workflow = create_workflow(spark, data_dir, packed=True, by_week=True).run(
        *_MODEL_QUERY_NAMES, "attach_market_lines"
    )
    workflow.bundle.save_blend(DEFAULT_BLEND)
    sheets_dir = f"{workflow.base}/processed/overlay_sheets"
    lines_df = workflow.read("attach_market_lines")
    return workflow.forecaster().predict_blended(
        workflow.split.live, None, sheets_dir, lines_df, align_scores=True
    )


def live_odds_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each live-season game from the raw odds API responses available at the start of its week."""
    workflow = create_workflow(spark, data_dir, packed=True, by_week=True).run(
        *_MODEL_QUERY_NAMES
    )
    workflow.bundle.save_blend(DEFAULT_BLEND)
    responses_df = workflow.feeds.read_or_empty("odds_responses")
    sheets_dir = f"{workflow.base}/processed/overlay_sheets"
    as_of = dt.datetime.combine(AS_OF_DATE, dt.time(), dt.timezone.utc)
    inputs = workflow.forecaster(), workflow.pinned, responses_df
    return price_slate(
        *inputs, workflow.split.live, None, as_of, sheets_dir, before_each_week=True
    ).select(
        "game_id",
        *WEEK_KEY,
        "priced_at",
        "event_id",
        "quoted_at",
        *BETTING_LINE_COLUMNS,
        "n_filled",
        "p_market_cal",
        "p_home_model",
        "p_meta",
        "p_final",
        "edge",
        "is_overlay",
    )


def season_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved models on the test season: reliability, predicted scores and ranked edges over the market."""
    workflow = create_workflow(spark, data_dir, packed=True).run(*_MODEL_QUERY_NAMES)
    return review_season(
        workflow.forecaster(),
        workflow.pinned["schedules"],
        f"{workflow.base}/processed/review",
        workflow.split,
    )


def feeds_to_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from feeds to exported picks and return each stage's output row count."""
    return create_workflow(spark, data_dir).run_all()
