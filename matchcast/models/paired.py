"""Paired logistic models with dense features, signed identity terms and their interactions, fitted jointly.

Input rows have ``features``, the ``slots`` of a ``Roster``, a 0/1 ``label``, and the ``subsets`` they belong to. They
are materialised once, and a pass neither shuffles nor writes them. Multiple models, such as a grid of penalties or the
folds of a backtest, share each pass: their coefficients are the columns of one matrix, so each identity has one array
of weights.

The solver is L-BFGS, preconditioned with the Gram matrix of the dense terms and its diagonal for the sparse ones. It
takes a few tens of passes for all models together, whereas MLlib's solver would need separate passes for each model.

As in MLlib, the coefficient vector is sent to every task. It takes 8 bytes per dense term and per identity and gate,
regardless of the number of games. Models share passes only while their combined vectors fit in
``MAX_SHARED_COEFFICIENTS``. Gradients are collected to the driver on every pass, so jobs fit through
``sharded.solved``, which keeps large models on the executors.
"""

import logging
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.matrices import group_rows_by_subset, to_list_array, to_matrix
from matchcast.models.linear import MAX_FEATURES
from matchcast.models.roster import UNKNOWN_SLOT, SLOT_SIGNS
from matchcast.models.scaling import Scaler
from matchcast.models.sums import Batches, sum_over_partitions

log = logging.getLogger(__name__)

MAX_SHARED_COEFFICIENTS = 1 << 22
MAX_ITERATIONS = 1_000
LBFGS_HISTORY_SIZE = 20
# Second derivative of the log-loss for a typical game. Only used for preconditioning, so it does not affect results.
TYPICAL_CURVATURE = 0.22


class DesignRows(NamedTuple):
    """Design matrix rows: a ``dense`` block, and a sparse block of column indices (``places``) and ``values``."""

    dense: np.ndarray
    places: np.ndarray
    values: np.ndarray

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        sparse = np.einsum("rt,rtm->rm", self.values, coefficients[self.places])
        return self.dense @ coefficients[: self.dense.shape[1]] + sparse

    def add_weighted(self, weights: np.ndarray, sums: np.ndarray) -> None:
        """Add ``X.T @ weights`` to ``sums`` in place, where X is this design matrix. ``sums`` must be C-contiguous."""
        sums[: self.dense.shape[1]] += self.dense.T @ weights
        flat_idx = self.places[:, :, None] * sums.shape[1] + np.arange(sums.shape[1])
        np.add.at(
            sums.reshape(-1),
            flat_idx.ravel(),
            (self.values[:, :, None] * weights[:, None, :]).ravel(),
        )


class InteractionGate(NamedTuple):
    """The interaction factor ``scale * (x + offset)``, where x is the scaled feature at index ``feature``."""

    feature: int
    offset: float
    scale: float


def _compute_gate_factors(
    gates: Sequence[InteractionGate], scaled: np.ndarray
) -> list[np.ndarray]:
    return [
        scale * (scaled[:, feature, None] + offset) for feature, offset, scale in gates
    ]


@dataclass(frozen=True)
class Design:
    """The column layout of a model's design matrix, in coefficient order.

    The ``width`` scaled features come first, then the interactions of each of the ``gates`` with each of the ``gaps``
    (feature differences, given as index pairs). These are followed by the intercept, one signed term per slot, and the
    interactions of those signed terms with each of the ``identity_gates``.
    """

    width: int
    n_slots: int
    gates: Sequence[InteractionGate] = ()
    gaps: Sequence[tuple[int, int]] = ()
    identity_gates: Sequence[InteractionGate] = ()

    @property
    def intercept(self) -> int:
        return self.width + len(self.gates) * len(self.gaps)

    @property
    def identities(self) -> slice:
        return slice(self.intercept + 1, self.intercept + 1 + self.n_slots)

    @property
    def size(self) -> int:
        return self.identities.stop + self.n_slots * len(self.identity_gates)

    def terms(self, scaled: np.ndarray, slots: np.ndarray) -> DesignRows:
        home_idx, away_idx = np.array(self.gaps, int).reshape(-1, 2).T
        diffs = scaled[:, home_idx] - scaled[:, away_idx]
        signs = SLOT_SIGNS * (slots != UNKNOWN_SLOT)
        return DesignRows(
            np.column_stack(
                [
                    scaled,
                    *(
                        diffs * factor
                        for factor in _compute_gate_factors(self.gates, scaled)
                    ),
                    np.ones(len(slots)),
                ]
            ),
            np.hstack(
                [
                    slots + offset
                    for offset in range(self.identities.start, self.size, self.n_slots)
                ]
            ),
            np.hstack(
                [
                    signs,
                    *(
                        signs * factor
                        for factor in _compute_gate_factors(self.identity_gates, scaled)
                    ),
                ]
            ),
        )


class Problem(NamedTuple):
    """An L2-regularised objective: a subset's summed log-loss plus half of each squared weight times its penalty.

    Identity main effects use ``identity_penalty``, or are fixed at 0 if it is None. All other weights except the
    intercept use ``penalty``. A subset must contain both classes unless its intercept is penalised.
    """

    subset: int
    penalty: float
    identity_penalty: float | None
    intercept_penalty: float = 0.0


@dataclass(frozen=True)
class PairedModels:
    """A set of models with one column of ``coefficients`` per problem. Each problem uses the scaler of its subset."""

    design: Design
    scalers: Sequence[Scaler]
    problems: Sequence[Problem]
    coefficients: np.ndarray

    @classmethod
    def untrained(
        cls, design: Design, scalers: Sequence[Scaler], problems: Sequence[Problem]
    ) -> "PairedModels":
        return cls(design, scalers, problems, np.zeros((design.size, len(problems))))

    def take(self, indices: Sequence[int]) -> "PairedModels":
        problems = [self.problems[index] for index in indices]
        return PairedModels(
            self.design, self.scalers, problems, self.coefficients[:, list(indices)]
        )

    def fit(self, rows: DataFrame, tolerance: float) -> "PairedModels":
        """Fit all problems on materialised rows from a warm start, until every update is below ``tolerance``."""
        rows = rows.select("features", "slots", "label", "subsets")
        coefficients = np.hstack(
            [_minimise(group, rows, tolerance) for group in self._groups()]
        )
        return PairedModels(self.design, self.scalers, self.problems, coefficients)

    def mean_losses(self, rows: DataFrame) -> list[float | None]:
        """Return each model's mean log-loss on its subset, or None if the subset is empty."""
        rows = rows.select("features", "slots", "label", "subsets")
        means = []
        for group in self._groups():
            n_rows, losses, _ = _compute_losses_and_gradients(group, rows)
            means += [
                float(loss / n) if n else None
                for n, loss in zip(n_rows, losses, strict=True)
            ]
        return means

    def logits(self) -> Column:
        """Return an array column with each model's logit, which is null for rows outside that model's subset."""
        return F.concat(*(group._logits() for group in self._groups()))

    def _logits(self) -> Column:
        @F.arrow_udf("array<double>")
        def logits(features: pa.Array, slots: pa.Array, subsets: pa.Array) -> pa.Array:
            result = np.full((len(slots), len(self.problems)), np.nan)
            for problem_idx, row_idx, terms in self.by_subset(
                {"features": features, "slots": slots, "subsets": subsets}
            ):
                result[np.ix_(row_idx, problem_idx)] = terms.times(
                    self.coefficients[:, problem_idx]
                )
            return to_list_array(result)

        return logits("features", "slots", "subsets")

    def by_subset(
        self, batch: pa.RecordBatch | dict
    ) -> Iterator[tuple[list[int], np.ndarray, DesignRows]]:
        """Yield the problem indices, batch row indices and design rows of each subset that has problems."""
        values = to_matrix(batch["features"], self.design.width)
        slots = to_matrix(batch["slots"], len(SLOT_SIGNS))
        for subset, row_idx in enumerate(
            group_rows_by_subset(batch["subsets"], len(self.scalers))
        ):
            if problem_idx := [
                index
                for index, problem in enumerate(self.problems)
                if problem.subset == subset
            ]:
                yield problem_idx, row_idx, self.design.terms(
                    self.scalers[subset].apply(values[row_idx]), slots[row_idx]
                )

    def _groups(self) -> Iterator["PairedModels"]:
        group_size = max(MAX_SHARED_COEFFICIENTS // self.design.size, 1)
        indices = range(len(self.problems))
        return (
            self.take(indices[start : start + group_size])
            for start in indices[::group_size]
        )


def loss_sums(models: PairedModels, batches: Batches) -> np.ndarray:
    """Return one column per model, holding its log-loss gradient, row count and summed log-loss, in that order."""
    n_coefs, accumulators = models.design.size, {}
    for batch in batches:
        labels = batch["label"].to_numpy()[:, None]
        for problem_idx, row_idx, terms in models.by_subset(batch):
            if (key := tuple(problem_idx)) not in accumulators:
                accumulators[key] = np.ascontiguousarray(
                    models.coefficients[:, problem_idx]
                ), np.zeros((n_coefs + 2, len(key)))
            coefficients, subset_sums = accumulators[key]
            z, y = terms.times(coefficients), labels[row_idx]
            terms.add_weighted(np.exp(-np.logaddexp(0, -z)) - y, subset_sums)
            subset_sums[-2] += len(row_idx)
            subset_sums[-1] += np.logaddexp(0, z * (1 - 2 * y)).sum(axis=0)
    sums = np.zeros((len(models.problems), n_coefs + 2))
    for key in list(accumulators):
        sums[list(key)] = accumulators.pop(key)[1].T
    return sums.T


def _compute_losses_and_gradients(
    models: PairedModels, rows: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each model's row count, summed log-loss and gradient (one column per model) in a single pass."""
    n_coefs, n_models = models.coefficients.shape
    flat_totals = sum_over_partitions(
        rows,
        (n_coefs + 2) * n_models,
        lambda batches: [loss_sums(models, batches).ravel()],
    )
    totals = flat_totals.reshape(-1, n_models)
    return totals[-2], totals[-1], totals[:-2]


def _curvatures(
    models: PairedModels, rows: DataFrame
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Approximate each subset's Hessian in one pass: a block for the leading dense terms, a diagonal for the rest."""
    subset_models = models.take(
        list(
            {
                problem.subset: index for index, problem in enumerate(models.problems)
            }.values()
        )
    )
    n_coefs = models.design.size
    block_size = min(models.design.intercept + 1, MAX_FEATURES)

    def accumulate_hessians(batches: Batches) -> Iterator[np.ndarray]:
        sums = np.zeros((len(subset_models.problems), n_coefs + block_size**2))
        for batch in batches:
            for (index,), row_idx, (dense, col_idx, values) in subset_models.by_subset(
                batch
            ):
                DesignRows(dense**2, col_idx, values**2).add_weighted(
                    np.ones((len(row_idx), 1)), sums[index, :, None]
                )
                sums[index, n_coefs:] += (
                    dense[:, :block_size].T @ dense[:, :block_size]
                ).ravel()
        yield TYPICAL_CURVATURE * sums.ravel()

    totals = sum_over_partitions(
        rows,
        len(subset_models.problems) * (n_coefs + block_size**2),
        accumulate_hessians,
    ).reshape(-1, n_coefs + block_size**2)
    problem_totals = zip(subset_models.problems, totals, strict=True)
    return {
        problem.subset: (
            sums[n_coefs:].reshape(block_size, block_size),
            sums[block_size:n_coefs],
        )
        for problem, sums in problem_totals
    }


class LbfgsSolver:
    """L-BFGS solver for one problem. ``trial`` is the next point to evaluate, or the solution once converged."""

    def __init__(
        self,
        start: np.ndarray,
        penalties: np.ndarray,
        inverse_block: np.ndarray,
        inverse_diagonal: np.ndarray,
    ):
        self.penalties = penalties
        self.inverse_block = inverse_block
        self.inverse_rest = inverse_diagonal
        self.accepted = start
        self.step = np.zeros_like(start)
        self.objective = np.inf
        self.slope = None
        self.history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=LBFGS_HISTORY_SIZE
        )

    @property
    def trial(self) -> np.ndarray:
        return self.accepted + self.step

    def dot(self, step: np.ndarray, gradient: np.ndarray) -> float:
        return step @ gradient

    def learn(self, loss: float, loss_gradient: np.ndarray) -> None:
        """Accept ``trial`` and compute the next step, or backtrack by halving the step if the objective increased."""
        trial = self.trial
        objective = loss + self.penalties @ trial**2 / 2
        gradient = loss_gradient + self.penalties * trial
        if not objective <= self.objective * (1 + 1e-12):
            self.step = self.step / 2
            return
        if self.slope is not None and self.dot(self.step, gradient - self.slope) > 0:
            self.history.append((self.step, gradient - self.slope))
        self.accepted, self.objective, self.slope = trial, objective, gradient
        self.step = -self._divided_by_hessian(gradient)

    def _preconditioned(self, vector: np.ndarray) -> np.ndarray:
        block_part, diagonal_part = np.split(vector, [len(self.inverse_block)])
        return np.concatenate(
            [self.inverse_block @ block_part, self.inverse_rest * diagonal_part]
        )

    def _divided_by_hessian(self, vector: np.ndarray) -> np.ndarray:
        alphas = []
        for step, grad_diff in reversed(self.history):
            alphas.append(self.dot(step, vector) / self.dot(step, grad_diff))
            vector = vector - alphas[-1] * grad_diff
        vector = self._preconditioned(vector)
        if self.history:
            step, grad_diff = self.history[-1]
            vector *= self.dot(step, grad_diff) / self.dot(
                self._preconditioned(grad_diff), grad_diff
            )
        for step, grad_diff in self.history:
            vector += (
                alphas.pop() - self.dot(vector, grad_diff) / self.dot(step, grad_diff)
            ) * step
        return vector


def init_solvers(models: PairedModels, rows: DataFrame) -> Iterator[LbfgsSolver]:
    design = models.design
    hessians = _curvatures(models, rows)

    def build_penalties(problem: Problem) -> np.ndarray:
        penalties = np.full(design.size, float(problem.penalty))
        penalties[design.intercept] = problem.intercept_penalty
        penalties[design.identities] = problem.identity_penalty or 1.0
        return penalties

    @cache
    def invert_block(problem: Problem) -> np.ndarray:
        block, _ = hessians[problem.subset]
        return np.linalg.inv(block + np.diag(build_penalties(problem)[: len(block)]))

    for problem, start in zip(models.problems, models.coefficients.T, strict=True):
        (block, diagonal), penalties, is_trainable = (
            hessians[problem.subset],
            build_penalties(problem),
            np.ones(design.size),
        )
        is_trainable[design.identities] = problem.identity_penalty is not None
        inverse_diagonal = is_trainable[len(block) :] / (
            diagonal + penalties[len(block) :]
        )
        yield LbfgsSolver(
            start * is_trainable,
            penalties,
            invert_block(problem._replace(identity_penalty=None)),
            inverse_diagonal,
        )


def _minimise(models: PairedModels, rows: DataFrame, tolerance: float) -> np.ndarray:
    """Run L-BFGS on all problems and return their coefficients.

    A converged problem is excluded from later passes, so its solution does not depend on the others fitted with it.
    """
    solvers = list(init_solvers(models, rows))
    active_idx = list(range(len(solvers)))
    for n_passes in range(1, MAX_ITERATIONS + 1):
        trial_models = models.take(active_idx)
        trial_models.coefficients[:] = np.column_stack(
            [solvers[index].trial for index in active_idx]
        )
        _, losses, gradients = _compute_losses_and_gradients(trial_models, rows)
        if not np.isfinite(gradients).all():
            raise ArithmeticError("a scaled feature of a training row is not finite")
        for index, loss, gradient in zip(active_idx, losses, gradients.T, strict=True):
            solvers[index].learn(loss, gradient)
        active_idx = [
            index
            for index in active_idx
            if np.abs(solvers[index].step).max() >= tolerance
        ]
        if not active_idx:
            log.info(
                "fitted %d models of %d coefficients in %d passes",
                len(solvers),
                models.design.size,
                n_passes,
            )
            return np.column_stack([solver.trial for solver in solvers])
    raise ArithmeticError(f"the weights did not converge in {MAX_ITERATIONS} passes")


def join_slot_weights(slots: DataFrame, weights: np.ndarray) -> DataFrame:
    """Replace the ``slot`` column with the corresponding ``weight``."""

    @F.arrow_udf("double")
    def weight(slot: pa.Array) -> pa.Array:
        return pa.array(weights[slot.to_numpy()])

    return slots.withColumn("weight", weight("slot")).drop("slot")
