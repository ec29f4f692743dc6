"""The compact home-win model: a paired comparison of both sides' form, plus team, quarterback and coach weights.

Form and identity weights are fitted jointly (see ``paired``). The fitted weights are stored as a table and applied by
joins, so the cost of scoring a week scales with that week's data. See ``joint`` for the model that uses every feature.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.config import WEEK_KEY
from matchcast.features.pregame import EFFICIENCY_METRICS
from matchcast.features.vocabulary import TOKEN_COLUMNS, explode_game_tokens
from matchcast.functions.numeric import finite_or_null
from matchcast.models.linear import LinearModel, linear_scores
from matchcast.models.paired import Design, PairedModels, Problem, join_slot_weights
from matchcast.models.roster import Roster
from matchcast.models.scaling import fit_scalers, matching_subset_ids
from matchcast.models.sharded import ShardedModels, solved
from matchcast.operators.lookups import skew_safe_left_join
from matchcast.runtime import checkpoint_to_shared_dir

CONTEXT_FEATURES = (
    "rest_diff",
    "is_div",
    "is_prime",
    "temp",
    "wind",
    "precip",
    "snow",
    "altitude_flag",
)
DIFFERENCE_FEATURES = (
    *(
        f"{metric}_{window}"
        for metric in (*EFFICIENCY_METRICS, "win_pct")
        for window in ("l4", "l8")
    ),
    "win_pct_to_date",
    "epa_per_db_l8",
    "ypa_l8",
    "qb_changed",
    "qb_is_out",
    "out_doubtful_total",
    "short_week",
    "bye_prev",
    "tz_travel",
)
# Interaction terms: game context that can amplify or dampen the effect of a difference in strength.
INTERACTION_GATES = {"is_div": "win_pct_l8", "precip": "pass_epa_pp_l8"}

WIN_FEATURES = {
    **{name: name for name in CONTEXT_FEATURES},
    **{f"{name}_gap": f"home_{name} - away_{name}" for name in DIFFERENCE_FEATURES},
    **{
        f"{gate}_by_{name}_gap": f"{gate} * (home_{name} - away_{name})"
        for gate, name in INTERACTION_GATES.items()
    },
}

FORM_PENALTIES = (1_000.0, 300.0, 100.0, 30.0, 10.0)
IDENTITY_PENALTIES = (100.0, 30.0)
# Keeps home advantage finite in a training set that has only one label.
INTERCEPT_PENALTY = 0.25
TOLERANCE = 1e-4

LABEL = "IF(home_score = away_score, NULL, int(home_score > away_score))"
IS_FINITE = "greatest(array_max(features), -array_min(features), 0D) < double('inf')"
IS_TRAINABLE = "label IS NOT NULL AND is_finite"


class Penalties(NamedTuple):
    """L2 regularisation strength for each part of the model. ``identity=None`` disables the identity weights."""

    form: float = 100.0
    identity: float | None = 100.0


PENALTY_CANDIDATES = [
    Penalties(form, identity)
    for identity, form in product((None, *IDENTITY_PENALTIES), FORM_PENALTIES)
]


@dataclass(frozen=True)
class WinModel:
    """A fitted home-win model.

    ``features`` maps names to SQL expressions over pre-game rows. ``identities`` has columns ``domain, token, weight``.
    """

    features: Mapping[str, str]
    form: LinearModel
    identities: DataFrame

    @classmethod
    def fit(
        cls,
        games: DataFrame,
        train_filter: str,
        validation_filter: str,
        features: Mapping[str, str] = WIN_FEATURES,
    ) -> tuple["WinModel", list[dict]]:
        """Return the best model and the validation loss of each candidate.

        ``games`` must hold materialised, trainable rows from ``build_model_inputs``.
        """
        roster = Roster.of(games.filter(train_filter))
        selection = IndexedGames.of(games, roster, len(features)).select(
            [train_filter], [validation_filter]
        )
        (best_penalties,), (losses,), (weights,) = (
            selection.chosen,
            selection.losses,
            selection.models.coefficients.T,
        )
        design, (scaler,) = selection.models.design, selection.models.scalers
        form = LinearModel(
            scaler, weights[: design.width].tolist(), float(weights[design.intercept])
        )
        identities = join_slot_weights(roster.table, weights[design.identities]).drop(
            "n_games"
        )
        tuning_results = [
            {**candidate._asdict(), "loss": loss, "chosen": candidate == best_penalties}
            for candidate, loss in losses.items()
        ]
        return cls(features, form, identities), tuning_results

    def score(self, inputs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Score each game from ``build_model_inputs``.

        The result has ``game_id``, the ``keep`` columns, a finite ``logit`` and ``has_unknown_personnel``.
        """
        scored_df = inputs.withColumn("form_logit", linear_scores([self.form])[0])
        finite_df = scored_df.withColumn(
            "form_logit",
            F.coalesce(finite_or_null("form_logit"), F.lit(self.form.intercept)),
        )
        return add_identity_weights(finite_df, self.identities, keep)


class SelectionResult(NamedTuple):
    """The best penalties, every candidate's validation loss and the best model for each training set."""

    chosen: list[Penalties]
    losses: list[dict[Penalties, float]]
    models: PairedModels


@dataclass(frozen=True)
class IndexedGames:
    """Trainable rows from ``build_model_inputs`` with their slots, checkpointed once and reused across fits.

    Training sets are defined by SQL filters, so a game that belongs to several sets is never duplicated.
    """

    rows: DataFrame
    design: Design

    @classmethod
    def of(
        cls, games: DataFrame, roster: Roster, width: int = len(WIN_FEATURES)
    ) -> "IndexedGames":
        return cls(
            checkpoint_to_shared_dir(roster.with_slots(games).drop(*TOKEN_COLUMNS)),
            Design(width, roster.n_slots),
        )

    def select(
        self, train_filters: Sequence[str], validation_filters: Sequence[str]
    ) -> SelectionResult:
        """Grid-search ``PENALTY_CANDIDATES`` for the lowest validation loss of each training set.

        Ties go to the simpler model. An empty validation set falls back to the default ``Penalties``.
        """
        param_grid = list(product(range(len(train_filters)), PENALTY_CANDIDATES))
        losses: list[dict[Penalties, float]] = [{} for _ in train_filters]
        with self._solved(
            train_filters, param_grid, np.zeros((self.design.size, len(param_grid)))
        ) as models:
            for (subset, penalties), loss in zip(
                param_grid,
                models.mean_losses(self._in(validation_filters)),
                strict=True,
            ):
                if loss is not None:
                    losses[subset][penalties] = loss
            best_penalties = [
                min(subset_losses, key=subset_losses.get, default=Penalties())
                for subset_losses in losses
            ]
            return SelectionResult(
                best_penalties,
                losses,
                models.take(
                    [param_grid.index(best) for best in enumerate(best_penalties)]
                ),
            )

    def fit(
        self,
        train_filters: Sequence[str],
        penalties: Sequence[Penalties],
        warm_starts: np.ndarray | None = None,
    ) -> PairedModels:
        """Fit one model per training set. Pass similar models' coefficients as ``warm_starts`` to converge faster."""
        warm_starts = (
            np.zeros((self.design.size, len(train_filters)))
            if warm_starts is None
            else warm_starts
        )
        with self._solved(
            train_filters, list(enumerate(penalties)), warm_starts
        ) as models:
            return models.take(range(len(train_filters)))

    def score(self, models: PairedModels, scores: Sequence[str]) -> DataFrame:
        """Return the games matching any filter in ``scores``, with a ``logits`` array from the corresponding models."""
        return (
            self._in(scores)
            .filter("size(subsets) > 0")
            .withColumn("logits", models.logits())
        )

    def _in(self, filters: Sequence[str]) -> DataFrame:
        return self.rows.withColumn("subsets", matching_subset_ids(filters))

    def _solved(
        self,
        train_filters: Sequence[str],
        wanted: Sequence[tuple[int, Penalties]],
        warm_starts: np.ndarray,
    ) -> AbstractContextManager[PairedModels | ShardedModels]:
        train_df = self._in(train_filters).select(
            "features", "slots", "label", "subsets"
        )
        # Many filters make query planning expensive, so checkpoint to evaluate them once instead of on every pass.
        train_df = (
            checkpoint_to_shared_dir(train_df) if len(train_filters) > 1 else train_df
        )
        problems = [
            Problem(subset, *penalties, INTERCEPT_PENALTY)
            for subset, penalties in wanted
        ]
        scalers = fit_scalers(train_df, self.design.width, len(train_filters))
        return solved(
            PairedModels(self.design, scalers, problems, warm_starts),
            train_df,
            TOLERANCE,
        )


def build_model_inputs(
    pregame_df: DataFrame, features: Mapping[str, str] = WIN_FEATURES
) -> DataFrame:
    """Return each game's identities, ``features`` array, ``is_finite`` flag and ``label`` (null without a winner)."""
    features_sql = (
        "array("
        + ", ".join(f"double({sql})" for sql in features.values())
        + ") AS features"
    )
    inputs = pregame_df.selectExpr(
        "game_id", *WEEK_KEY, *TOKEN_COLUMNS, f"{LABEL} AS label", features_sql
    )
    return inputs.selectExpr("*", f"{IS_FINITE} AS is_finite")


def count_trainable_games(inputs: DataFrame) -> DataFrame:
    """Count the games in each ``split``: total, unlabelled, with non-finite features, and trainable."""
    return inputs.groupBy("split").agg(
        F.expr("count(*) AS n_games"),
        F.expr("count_if(label IS NULL) AS n_without_label"),
        F.expr("count_if(NOT is_finite) AS n_not_finite"),
        F.expr(f"count_if({IS_TRAINABLE}) AS n_trainable"),
    )


def add_identity_weights(
    games: DataFrame, weights: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Compute ``logit`` as ``form_logit`` plus the home weights minus the away weights. Unseen identities add 0."""
    return (
        skew_safe_left_join(
            explode_game_tokens(games, ["game_id", *keep, "form_logit"]),
            weights,
            ["domain", "token"],
        )
        .groupBy("game_id", *keep)
        .agg(
            F.expr("max(form_logit) + coalesce(sum(sign * weight), 0D) AS logit"),
            F.expr(
                "count(IF(domain = 'team', NULL, weight)) < 4 AS has_unknown_personnel"
            ),
        )
    )
