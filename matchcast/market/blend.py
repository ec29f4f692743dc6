"""Calibrate market probabilities and blend them with model predictions."""

from dataclasses import astuple, dataclass, fields, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.evaluation.metrics import SKILL_EPSILON, compute_probability_metrics
from matchcast.functions.numeric import (
    as_column,
    clip,
    clip_probability,
    log_loss,
    logit,
    sigmoid,
)
from matchcast.functions.odds import fair_probability, market_probability
from matchcast.models.linear import LinearModel, LogisticProblem, fit_logistic
from matchcast.models.picks import SERVED_PROBABILITY_RANGE
from matchcast.models.scaling import Scaler, fit_scaler
from matchcast.operators.holdout import with_holdout
from matchcast.operators.ordering import column_percentile
from matchcast.runtime import (
    checkpoint_to_shared_dir,
    run_concurrently,
    create_small_df,
)

# Logits are capped at this percentile of their magnitude, within these limits. The default applies to empty input.
CAP_PERCENTILE = 0.99
MIN_CAP, MAX_CAP, DEFAULT_CAP = 2.5, 8.0, 4.0

STACK_HOLDOUT_FRACTION = Fraction(3, 10)
WEIGHT_STEPS = 200
DEFAULT_WEIGHT = 0.9

HAS_MONEYLINES = "home_moneyline IS NOT NULL AND away_moneyline IS NOT NULL"


@dataclass(frozen=True)
class Blend:
    """Fitted blend parameters: market orientation, Platt scaling, logit caps, the stacking model and its weight.

    The stacking model is a logistic regression on the capped, standardised model and market logits. If it could
    not be fitted, its parameters are None and the base model's probability is used as a fallback.
    """

    n_fit: int = 0
    n_holdout: int = 0
    flipped: bool = False
    platt_a: float = 1.0
    platt_b: float = 0.0
    cap_model: float = DEFAULT_CAP
    cap_market: float = DEFAULT_CAP
    mean_model: float | None = None
    mean_market: float | None = None
    scale_model: float | None = None
    scale_market: float | None = None
    coef_model: float | None = None
    coef_market: float | None = None
    intercept: float | None = None
    shrink_lambda: float = DEFAULT_WEIGHT

    @classmethod
    def from_dict(cls, params: dict) -> "Blend":
        """Build a blend from a dict, using defaults for missing or null values."""
        return cls(
            **{
                field.name: params[field.name]
                for field in fields(cls)
                if params.get(field.name) is not None
            }
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        sql_types = {int: "bigint", bool: "boolean"}
        schema = ", ".join(
            f"{field.name} {sql_types.get(field.type, 'double')}"
            for field in fields(self)
        )
        return create_small_df(spark, [astuple(self)], schema)

    def oriented(self, p_market: Column | str) -> Column:
        return 1 - as_column(p_market) if self.flipped else as_column(p_market)

    def market_logit(self, p_market: Column | str) -> Column:
        """Return the calibrated log-odds of a raw market probability."""
        return logit(self.oriented(p_market)) * self.platt_a + self.platt_b

    def stacked(
        self,
        model_logit: Column | str = "model_logit",
        market_logit: Column | str = "market_logit",
    ) -> Column:
        if self.intercept is None:
            return F.when(F.isnotnull(market_logit), sigmoid(model_logit))
        model_z = (
            clip(model_logit, -self.cap_model, self.cap_model) - self.mean_model
        ) / self.scale_model
        market_z = (
            clip(market_logit, -self.cap_market, self.cap_market) - self.mean_market
        ) / self.scale_market
        return sigmoid(
            model_z * self.coef_model + market_z * self.coef_market + self.intercept
        )

    def shrunk(self) -> Column:
        """Shrink ``p_meta`` towards ``p_market_cal``."""
        return F.expr(
            f"{self.shrink_lambda!r}D * p_meta + {1 - self.shrink_lambda!r}D * p_market_cal"
        )


# Production blend: the most recently fitted calibration, caps, stacking model and weight.
DEFAULT_BLEND = Blend(
    platt_a=0.9225,
    platt_b=0.0339,
    cap_model=2.5,
    cap_market=2.5,
    mean_model=0.1744,
    mean_market=0.2208,
    scale_model=1.8961,
    scale_market=0.7376,
    coef_model=1.7903,
    coef_market=0.305,
    intercept=0.3532,
    shrink_lambda=0.96,
)


def with_stacked_probability(games: DataFrame, blend: Blend) -> DataFrame:
    """Add ``p_model``, ``p_market_cal``, ``p_meta`` and its ``edge`` to games with lines and ``model_logit``."""
    return (
        games.withColumn("p_market", market_probability())
        .withColumn("market_logit", blend.market_logit("p_market"))
        .withColumns(
            {"p_model": sigmoid("model_logit"), "p_market_cal": sigmoid("market_logit")}
        )
        .withColumn("p_meta", blend.stacked())
        .withColumn("edge", F.expr("p_meta - p_market_cal"))
    )


def with_served_blend(games: DataFrame, blend: Blend) -> DataFrame:
    """Add ``p_market_cal``, ``p_meta``, ``p_final`` and its ``edge`` to games with lines and ``p_home_model``.

    ``p_meta`` and ``p_final`` are clipped after blending. Without market odds, ``p_final`` falls back to the model
    probability and the other three columns are null.
    """
    return (
        with_stacked_probability(
            games.withColumn(
                "model_logit", F.expr("ln(p_home_model / (1 - p_home_model))")
            ),
            blend,
        )
        .withColumn("p_final", F.coalesce(blend.shrunk(), "p_home_model"))
        .withColumns(
            {
                name: clip(name, *SERVED_PROBABILITY_RANGE)
                for name in ("p_meta", "p_final")
            }
        )
        .withColumn("edge", F.expr("p_final - p_market_cal"))
    )


def fit_market_calibration(games: DataFrame) -> Blend:
    """Detect inverted market probabilities and fit Platt scaling, using decided games with both moneylines."""
    probs = checkpoint_to_shared_dir(
        games.select(
            F.lit(0).alias("everything"), "y_home", fair_probability().alias("p")
        )
    )
    metrics = compute_probability_metrics(probs, ["everything"], "p").first()
    if metrics is None or metrics.auc is None:
        return Blend()
    blend = Blend(flipped=metrics.auc < 0.5)
    identity_scaler = Scaler(mean=[0.0], scale=[1.0], n_missing=[0])
    platt = _fit_with_unit_penalty(
        probs.withColumn("features", F.array(blend.market_logit("p"))), identity_scaler
    )
    return replace(blend, platt_a=platt.weights[0], platt_b=platt.intercept)


def _fit_with_unit_penalty(games: DataFrame, scaler: Scaler) -> LinearModel:
    train_df = games.selectExpr("features", "y_home AS label", "array(0) AS subsets")
    return fit_logistic(train_df, [LogisticProblem(scaler, penalty=1.0)])[0]


def with_stack_holdout(games: DataFrame) -> DataFrame:
    """Flag the validation games that are held out from fitting the stacking model to tune the blend weight."""
    return with_holdout(games, ["y_home"], STACK_HOLDOUT_FRACTION)


def fit_stack(games: DataFrame, calibration: Blend) -> Blend:
    """Fit the logit caps, stacking model and blend weight on top of a market calibration.

    ``games`` must be decided and have both moneylines, ``model_logit`` and ``in_holdout``.
    """
    market_logit = calibration.market_logit(fair_probability()).alias("market_logit")
    games = checkpoint_to_shared_dir(
        games.select("y_home", "in_holdout", "model_logit", market_logit)
    )
    abs_logits = games.selectExpr(
        "abs(model_logit) AS model", "abs(market_logit) AS market"
    )
    counts = games.selectExpr(
        "count_if(NOT in_holdout)",
        "count_if(NOT in_holdout AND y_home = 1)",
        "count_if(in_holdout)",
    )
    raw_caps, (n_fit, n_fit_wins, n_holdout) = run_concurrently(
        games.sparkSession,
        lambda: column_percentile(abs_logits, abs_logits.columns, CAP_PERCENTILE),
        counts.first,
    )
    cap_model, cap_market = (
        min(max(raw_caps.get(name, DEFAULT_CAP), MIN_CAP), MAX_CAP)
        for name in abs_logits.columns
    )
    blend = replace(
        calibration,
        n_fit=n_fit,
        n_holdout=n_holdout,
        cap_model=cap_model,
        cap_market=cap_market,
    )
    if not 0 < n_fit_wins < n_fit:
        return blend

    capped_logits = F.array(
        clip("model_logit", -cap_model, cap_model),
        clip("market_logit", -cap_market, cap_market),
    )
    train_df = games.filter("NOT in_holdout").withColumn("features", capped_logits)
    meta_model = _fit_with_unit_penalty(train_df, fit_scaler(train_df, width=2))
    blend = replace(
        blend,
        mean_model=meta_model.scaler.mean[0],
        mean_market=meta_model.scaler.mean[1],
        scale_model=meta_model.scaler.scale[0],
        scale_market=meta_model.scaler.scale[1],
        coef_model=meta_model.weights[0],
        coef_market=meta_model.weights[1],
        intercept=meta_model.intercept,
    )
    return replace(
        blend, shrink_lambda=_select_blend_weight(games.filter("in_holdout"), blend)
    )


def _select_blend_weight(holdout: DataFrame, blend: Blend) -> float:
    """Grid-search the blend weight by holdout log-loss in a single aggregation. Ties go to the lowest weight."""
    p_blended = F.expr(
        f"p_market_cal + step / {WEIGHT_STEPS} * (p_meta - p_market_cal)"
    )
    losses = (
        holdout.select(
            "y_home",
            blend.stacked().alias("p_meta"),
            sigmoid("market_logit").alias("p_market_cal"),
        )
        .selectExpr("*", f"explode(sequence(0, {WEIGHT_STEPS})) AS step")
        .groupBy("step")
        .agg(F.sum(log_loss(clip_probability(p_blended, SKILL_EPSILON), "y_home")))
        .collect()
    )
    return (
        min((loss, step) for step, loss in losses)[1] / WEIGHT_STEPS
        if losses
        else DEFAULT_WEIGHT
    )
