"""Find overlays: games where the blended probability differs from the market by a meaningful but plausible margin."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.ordering import with_row_number
from matchcast.operators.ranking import top_k_per_group


@dataclass(frozen=True)
class OverlayThresholds:
    """Inclusive bounds on the market and blended probabilities and on the absolute edge."""

    prob_low: float = 0.10
    prob_high: float = 0.90
    edge_min: float = 0.05
    edge_max: float = 0.20

    def condition(self, blended_col: str) -> str:
        in_range = f"BETWEEN {self.prob_low!r}D AND {self.prob_high!r}D"
        return (
            f"p_market_cal {in_range} AND {blended_col} {in_range} "
            f"AND abs(edge) BETWEEN {self.edge_min!r}D AND {self.edge_max!r}D"
        )

    def flag(self, games: DataFrame, blended_col: str) -> DataFrame:
        """Add ``is_overlay``, which is 0 for games without market odds."""
        return games.selectExpr(
            "*", f"IF({self.condition(blended_col)}, 1, 0) AS is_overlay"
        )

    def keep(self, games: DataFrame, blended_col: str) -> DataFrame:
        """Filter the games to overlays."""
        # With a plain filter, predicate pushdown would inline the blend expression into every comparison until the
        # generated code fails to compile. Spark does not push down a filter on a generator's output.
        return (
            games.selectExpr("*", f"stack(1, {self.condition(blended_col)}) AS kept")
            .filter("kept")
            .drop("kept")
        )


EXPORT_THRESHOLDS = OverlayThresholds()
PREVIEW_THRESHOLDS = OverlayThresholds(edge_max=0.30)


def get_top_overlays(
    games: DataFrame,
    per_season: int = 10,
    thresholds: OverlayThresholds = PREVIEW_THRESHOLDS,
) -> DataFrame:
    """Return each season's ``p_meta`` overlays with the largest absolute edge, ranked in ``edge_rank``."""
    order_by = [F.abs("edge").desc(), "game_id"]
    return top_k_per_group(
        thresholds.keep(games, "p_meta"), ["season"], order_by, per_season, "edge_rank"
    )


def with_preview_rank(
    games: DataFrame, thresholds: OverlayThresholds = PREVIEW_THRESHOLDS
) -> DataFrame:
    """Add ``preview_rank`` to stored games, ranking ``p_meta`` overlays from 1 by descending absolute edge.

    Other games get null. If no game has market odds, ``p_meta`` falls back to the model probability and only the
    probability bounds apply.
    """
    if games.filter("p_market_cal IS NOT NULL").isEmpty():
        games = games.withColumn("p_meta", F.col("p_model"))
        overlays = games.filter(
            F.col("p_meta").between(thresholds.prob_low, thresholds.prob_high)
        )
    else:
        overlays = thresholds.keep(games, "p_meta")
    ranks = with_row_number(
        overlays.selectExpr("struct(-abs(edge) AS size, game_id) AS place"),
        [],
        "place",
        "rank",
    )
    return games.join(
        ranks.selectExpr("place.game_id", "int(rank) AS preview_rank"),
        "game_id",
        "left",
    )


def summarize_overlay_results(
    games: DataFrame, thresholds: OverlayThresholds = EXPORT_THRESHOLDS
) -> DataFrame:
    """Return each season's overlay hit rate alongside the rates expected by the market and the blend."""
    is_settled = "home_score <> away_score"
    n_won_expr = f"count_if({is_settled} AND (edge > 0) = (home_score > away_score))"

    def expected_hit_rate(prob_col: str) -> str:
        return (
            f"avg(IF(edge > 0, {prob_col}, 1 - {prob_col})) FILTER (WHERE {is_settled})"
        )

    return (
        thresholds.keep(games, "p_final")
        .groupBy("season")
        .agg(
            F.expr("count(*) AS n_overlays"),
            F.expr(f"count_if({is_settled}) AS n_settled"),
            F.expr(f"{n_won_expr} AS n_won"),
            F.expr(f"try_divide({n_won_expr}, count_if({is_settled})) AS hit_rate"),
            F.expr(f"{expected_hit_rate('p_market_cal')} AS market_expected"),
            F.expr(f"{expected_hit_rate('p_final')} AS blend_expected"),
        )
    )
