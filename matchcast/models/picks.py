"""Convert model logits and projected points into human-readable picks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.config import FIXTURE_COLUMNS, WEEK_KEY
from matchcast.functions.numeric import clip, sigmoid
from matchcast.operators.ranking import top_k_per_group

# Served probabilities are clipped to this range.
SERVED_PROBABILITY_RANGE = (0.02, 0.98)
# Points added to the margin per unit of home-win probability above 0.5, when scores are aligned.
ALIGNMENT_POINTS = 3.0
# Home-win probability thresholds at or beyond which a margin that favours the other team is flagged.
CLEAR_HOME, CLEAR_AWAY = 0.65, 0.35


def served_probability(model_logit: Column | str = "model_logit") -> Column:
    """Convert a calibrated logit to a home-win probability, clipped to ``SERVED_PROBABILITY_RANGE``."""
    return clip(sigmoid(model_logit), *SERVED_PROBABILITY_RANGE)


def with_predicted_winner(games: DataFrame) -> DataFrame:
    """Add ``p_home_model``, ``winner_pred`` and ``confidence``, derived from the calibrated ``model_logit``."""
    # Use the absolute logit so that equally confident home and away picks tie exactly.
    confidence = 2 * (served_probability(F.abs("model_logit")) - 0.5)
    return games.withColumns(
        {"p_home_model": served_probability(), "confidence": confidence}
    ).selectExpr("*", "IF(p_home_model >= 0.5D, home_team, away_team) AS winner_pred")


def with_consistency_flag(games: DataFrame, align_scores: bool) -> DataFrame:
    """Add ``aligned_margin`` and ``consistency_flag``, set to 'DISAGREE' if the margin opposes a clear favourite."""
    adjustment_sql = (
        f"{ALIGNMENT_POINTS}D * (p_home_model - 0.5D)" if align_scores else "0D"
    )
    is_inconsistent_sql = f"p_home_model >= {CLEAR_HOME}D AND aligned_margin < 0 OR p_home_model <= {CLEAR_AWAY}D AND aligned_margin > 0"
    return games.selectExpr(
        "*", f"pred_margin + {adjustment_sql} AS aligned_margin"
    ).selectExpr("*", f"IF({is_inconsistent_sql}, 'DISAGREE', '') AS consistency_flag")


def build_pick_sheet(games: DataFrame, align_scores: bool) -> DataFrame:
    """Build the published picks from ``model_logit`` and the projections. Half-even rounding is applied last."""
    return with_consistency_flag(with_predicted_winner(games), align_scores).selectExpr(
        *FIXTURE_COLUMNS,
        "p_home_model",
        "1 - p_home_model AS p_away_model",
        "bround(100 * p_home_model, 1) AS home_prob_pct",
        "bround(100 * (1 - p_home_model), 1) AS away_prob_pct",
        "winner_pred",
        "confidence",
        "bround(pred_home_score, 1) AS pred_home_score",
        "bround(pred_away_score, 1) AS pred_away_score",
        "bround(aligned_margin, 1) AS pred_margin",
        "bround(pred_total, 1) AS pred_total",
        "consistency_flag",
    )


def get_most_confident_picks(games: DataFrame, picks_per_week: int = 10) -> DataFrame:
    """Return each week's most confident picks, with their rank in ``pick_rank``."""
    return top_k_per_group(
        with_predicted_winner(games),
        WEEK_KEY,
        [F.desc("confidence"), "game_id"],
        picks_per_week,
        "pick_rank",
    )
