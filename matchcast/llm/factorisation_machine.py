"""Second-order factorisation machine (Rendle, 2010) for binary classification on sparse features."""

import math
from dataclasses import dataclass

import numpy as np

from matchcast.llm.boosted_trees import logistic, prior_log_odds
from matchcast.llm.texts import sizes_to_offsets, offsets_to_segment_ids, segment_sums


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``r`` has ``values[i]`` in ``columns[i]`` for ``bounds[r] <= i < bounds[r + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        bounds = sizes_to_offsets(sizes)
        entry_indices = np.repeat(
            self.bounds[row_indices] - bounds[:-1], sizes
        ) + np.arange(bounds[-1])
        return SparseRows(
            bounds,
            self.columns[entry_indices].astype(np.intp),
            self.values[entry_indices],
        )


@dataclass(frozen=True)
class AdaGradParams:
    """Mini-batch AdaGrad hyperparameters. Small datasets train for extra epochs to reach ``min_steps`` updates."""

    rank: int = 4
    epochs: int = 3
    min_steps: int = 150
    batch_rows: int = 128
    learning_rate: float = 0.3
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters. The interaction weight of features i and j is ``factors[:, i] @ factors[:, j]``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def terms(
        self, features: SparseRows
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Return the log-odds and, for each latent factor, the per-entry contributions and their row sums.

        The pairwise interaction term is (square of the sum - sum of squares) / 2, which takes linear time to compute.
        """
        contributions = [
            factor[features.columns] * features.values for factor in self.factors
        ]
        row_sums = [
            segment_sums(contrib, features.bounds, np.float64)
            for contrib in contributions
        ]
        entry_terms = (
            self.weights[features.columns] * features.values
            - sum(contrib * contrib for contrib in contributions) / 2
        )
        return (
            self.bias
            + segment_sums(entry_terms, features.bounds, np.float64)
            + sum(s * s for s in row_sums) / 2,
            contributions,
            row_sums,
        )

    def chance(self, features: SparseRows) -> np.ndarray:
        return logistic(self.terms(features)[0])


def fit_factorisation_machine(
    features: SparseRows, labels: np.ndarray, n_features: int, config: AdaGradParams
) -> FactorisationMachine:
    """Fit the model by minimising L2-regularised logistic loss. Unused features keep zero weights and factors."""
    rng = np.random.default_rng(config.seed)
    parameters = np.vstack(
        [np.zeros(n_features), rng.normal(0, 0.01, (config.rank, n_features))]
    )
    parameters *= np.bincount(features.columns, minlength=n_features) > 0
    model = FactorisationMachine(prior_log_odds(labels), parameters[0], parameters[1:])
    # A positive initial accumulator keeps the first updates for rare words small.
    accumulators = np.full(parameters.shape, 0.01)
    n_batches = math.ceil(len(labels) / config.batch_rows)
    for _ in range(
        max(config.epochs, math.ceil(config.min_steps / n_batches)) if n_batches else 0
    ):
        for batch_indices in np.array_split(rng.permutation(len(labels)), n_batches):
            batch = features.take(batch_indices)
            row_ids = offsets_to_segment_ids(batch.bounds)
            log_odds, contributions, row_sums = model.terms(batch)
            linear_grad = (
                (logistic(log_odds) - labels[batch_indices]) / len(batch_indices)
            )[row_ids] * batch.values
            entry_grads = [
                linear_grad,
                *(
                    linear_grad * (row_sum[row_ids] - contrib)
                    for contrib, row_sum in zip(contributions, row_sums, strict=True)
                ),
            ]
            for parameter, accumulator, entry_grad in zip(
                parameters, accumulators, entry_grads, strict=True
            ):
                gradient = (
                    np.bincount(batch.columns, entry_grad, n_features)
                    + config.penalty * parameter
                )
                accumulator += gradient * gradient
                parameter -= config.learning_rate * gradient / np.sqrt(accumulator)
    return model
