"""Model selection by validation loss, with early stopping."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.numeric import logit_loss
from matchcast.models.linear import (
    LinearModel,
    LogisticProblem,
    fit_logistic,
    linear_scores,
)
from matchcast.models.scaling import fit_scaler

# Ordered from the strongest regularisation to the weakest.
PENALTY_GRID = (10_000.0, 3_000.0, 1_000.0, 300.0, 100.0, 30.0, 10.0, 3.0, 1.0)


@dataclass
class EarlyStopping:
    """Track validation losses. A candidate is the new best only if it improves the loss by more than ``min_gain``."""

    patience: int = 2
    min_gain: float = 1e-4
    losses: list[float] = field(default_factory=list)
    best: int = 0

    def is_new_best(self, loss: float) -> bool:
        self.losses.append(loss)
        if loss < self.losses[self.best] - self.min_gain:
            self.best = len(self.losses) - 1
        return self.best == len(self.losses) - 1

    @property
    def should_stop(self) -> bool:
        return len(self.losses) - 1 - self.best >= self.patience


def compute_validation_losses(
    validation_df: DataFrame, models: Sequence[LinearModel]
) -> list[float]:
    """Return each model's mean log-loss on rows with ``features`` and ``label``, or an empty list without rows."""
    logits_df = validation_df.select(
        "label", F.posexplode_outer(linear_scores(models)).alias("model", "logit")
    )
    losses_df = logits_df.groupBy("model").agg(F.avg(logit_loss("logit", "label")))
    return [loss for _, loss in sorted(losses_df.collect())]


def select_penalty(
    train_df: DataFrame,
    validation_df: DataFrame,
    n_features: int,
    penalties: Sequence[float] = PENALTY_GRID,
    intercept_penalty: float = 0.0,
) -> tuple[LinearModel, EarlyStopping]:
    """Return the logistic model with the best penalty and the early-stopping history.

    The first penalty is used if there are no validation rows. The whole grid is fitted in the same passes, since an
    extra model costs far less than an extra pass.
    """
    scaler = fit_scaler(train_df, n_features)
    problems = [
        LogisticProblem(scaler, penalty, intercept_penalty=intercept_penalty)
        for penalty in penalties
    ]
    models = fit_logistic(
        train_df.selectExpr("features", "label", "array(0) AS subsets"), problems
    )
    early_stopping = EarlyStopping()
    for loss in compute_validation_losses(validation_df, models):
        if not early_stopping.is_new_best(loss) and early_stopping.should_stop:
            break
    return models[early_stopping.best], early_stopping
