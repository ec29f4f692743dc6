"""Serving jobs that export weekly pick sheets and overlay sheets."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.config import FIXTURE_COLUMNS, WEEK_KEY
from matchcast.features.games import BETTING_LINE_COLUMNS
from matchcast.market.blend import Blend, with_served_blend, with_stacked_probability
from matchcast.market.overlays import EXPORT_THRESHOLDS, OverlayThresholds
from matchcast.models.bundle import Bundle
from matchcast.models.picks import (
    build_pick_sheet,
    served_probability,
    with_consistency_flag,
)
from matchcast.models.scores import PROJECTION_COLUMNS
from matchcast.models.win import build_model_inputs
from matchcast.operators.columns import non_key_columns
from matchcast.runtime import checkpoint_to_shared_dir, run_concurrently, log_report
from matchcast.sources.sheets import write_weekly_sheets

log = logging.getLogger(__name__)


def slate_filter_sql(season: int, week: int | None) -> str:
    """Return a SQL predicate for the games of one week, or of the whole season if ``week`` is None."""
    return f"season = {season}" + ("" if week is None else f" AND week = {week}")


@dataclass(frozen=True)
class Forecaster:
    """Runs batch inference with the saved models: points from ``game_rows`` and winners from ``pregame_rows``.

    With ``joint``, winners are predicted by the model trained on all features. Each call reads a single bundle version.
    """

    bundle: Bundle
    game_rows: DataFrame
    pregame_rows: DataFrame
    joint: bool = False

    def pinned(self) -> "Forecaster":
        """Return a copy pinned to the current bundle version, unaffected by models published later."""
        return replace(self, bundle=self.bundle.draft())

    def rate(self, condition: Column | str) -> DataFrame:
        """Score the games matching ``condition``, returning the raw ``logit`` and the calibrated ``model_logit``."""
        features_df = self.pregame_rows.filter(condition)
        passthrough_columns = [*WEEK_KEY, "label", "is_finite"]
        if self.joint:
            scored_df = self.bundle.joint_win_model().transform(features_df)
        else:
            model = self.bundle.win_model()
            temperature = F.lit(self.bundle.temperature())
            scored_df = model.score(
                build_model_inputs(features_df, model.features), passthrough_columns
            ).withColumn("temperature", temperature)
        return scored_df.selectExpr(
            "game_id",
            *passthrough_columns,
            "has_unknown_personnel",
            "logit",
            "logit / temperature AS model_logit",
        )

    def predict_pure(
        self, season: int, week: int | None, output_dir: str, align_scores: bool = False
    ) -> DataFrame:
        """Write and return the model-only picks for one week, or for the whole season if ``week`` is None."""
        return export_picks(
            self.pinned()._scored(season, week), output_dir, align_scores
        )

    def predict_blended(
        self,
        season: int,
        week: int | None,
        output_dir: str,
        lines: DataFrame | None,
        thresholds: OverlayThresholds = EXPORT_THRESHOLDS,
        blend_weight: float | None = None,
        align_scores: bool = False,
    ) -> DataFrame:
        """Return predictions blended with the market, and write the games flagged as overlays.

        Falls back to model-only picks if the market is disabled (``lines`` is None) or no blend is saved.
        """
        forecaster = self.pinned()
        blend = forecaster.bundle.blend()
        if lines is None or blend is None:
            log.warning(
                "giving model-only picks: %s",
                "the market is off" if lines is None else "no blend is saved",
            )
            return self.predict_pure(season, week, output_dir, align_scores)
        if blend_weight is not None:
            blend = replace(blend, shrink_lambda=blend_weight)

        predictions_df = forecaster._scored(season, week).withColumn(
            "p_home_model", served_probability()
        )
        with_lines_df = with_consistency_flag(predictions_df, align_scores).join(
            lines.select("game_id", *BETTING_LINE_COLUMNS), "game_id", "left"
        )
        probability_columns = [
            "p_market_cal",
            "p_home_model",
            "p_meta",
            "p_final",
            "edge",
        ]
        blended_df = with_served_blend(with_lines_df, blend).select(
            *FIXTURE_COLUMNS,
            *probability_columns,
            *PROJECTION_COLUMNS,
            "consistency_flag",
        )
        return _export_overlays(thresholds.flag(blended_df, "p_final"), output_dir)

    def _scored(self, season: int, week: int | None) -> DataFrame:
        """Return the slate's games with projected points and the calibrated ``model_logit``."""
        slate_filter = slate_filter_sql(season, week)

        def predict_logits() -> DataFrame:
            scored_df = checkpoint_to_shared_dir(self.rate(slate_filter))
            unknown_counts_df = scored_df.groupBy(*WEEK_KEY).agg(
                F.expr("count_if(has_unknown_personnel) AS n_games")
            )
            log_report(
                log, "games with an unknown quarterback or coach", unknown_counts_df
            )
            return scored_df.select("game_id", "model_logit")

        def predict_points() -> DataFrame:
            return checkpoint_to_shared_dir(
                self.bundle.score_models().project(self.game_rows.filter(slate_filter))
            )

        projections_df, logits_df = run_concurrently(
            self.bundle.spark, predict_points, predict_logits
        )
        return projections_df.join(logits_df, "game_id")


def export_picks(
    games: DataFrame, output_dir: str, align_scores: bool = False
) -> DataFrame:
    """Write one pick sheet per week, by descending confidence, from games with ``model_logit`` and projections."""
    picks_df = checkpoint_to_shared_dir(build_pick_sheet(games, align_scores))
    write_weekly_sheets(
        picks_df, output_dir, picks_df.columns, rank_by=F.col("confidence")
    )
    return picks_df


def export_season_overlays(
    games: DataFrame,
    blend: Blend,
    output_dir: str,
    thresholds: OverlayThresholds = EXPORT_THRESHOLDS,
    shrunk: bool = False,
) -> DataFrame:
    """Apply the blend's stacking model to games with lines and ``model_logit``, and write each week's overlays.

    With ``shrunk``, the stacked probability is first shrunk towards the market by the blend weight.
    """
    stacked_df = with_stacked_probability(games, blend).select(
        *FIXTURE_COLUMNS, "p_market_cal", "p_model", "p_meta", "edge"
    )
    if shrunk:
        stacked_df = stacked_df.withColumns(
            {"p_meta": blend.shrunk(), "edge": blend.shrunk() - F.col("p_market_cal")}
        )
    return _export_overlays(thresholds.flag(stacked_df, "p_meta"), output_dir)


def _export_overlays(flagged_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one sheet per week, by descending absolute edge. Weeks without overlays get a header-only sheet."""
    games = checkpoint_to_shared_dir(flagged_df)
    columns = non_key_columns(games, ["is_overlay"])
    write_weekly_sheets(
        games.filter("is_overlay = 1"),
        output_dir,
        columns,
        rank_by=F.abs("edge"),
        weeks=games,
    )
    return games
