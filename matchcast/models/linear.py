"""Ridge and logistic regression on an array column ``features``.

Both need only small sums over the rows, whose size depends on the number of features and not on the data.
Many logistic models, such as the folds of a backtest or a ladder of penalties, share each pass, and Newton's
method needs about five passes where a gradient method needs dozens for each model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.matrices import group_rows_by_subset, to_list_array, to_matrix
from matchcast.functions.numeric import double_array_literal, logit_loss, sigmoid
from matchcast.models.scaling import Scaler
from matchcast.models.sums import Batches, sum_over_partitions
from matchcast.operators.checks import DataCheckError

# The sums hold a square matrix of this width at most, which is 128 MiB.
MAX_FEATURES = 4_096
MAX_ITERATIONS = 60
# Up to this many features, one model's sums are few enough to be plain aggregates.
MAX_JVM_MODEL_WIDTH = 3


@dataclass(frozen=True)
class LinearModel:
    """``intercept + weights · scaled features``."""

    scaler: Scaler
    weights: list[float]
    intercept: float

    @classmethod
    def from_dict(cls, saved: dict) -> "LinearModel":
        return cls(Scaler(**saved["scaler"]), saved["weights"], saved["intercept"])


@dataclass(frozen=True)
class LogisticProblem:
    """Minimise summed log-loss on one subset of the rows plus ``penalty / 2`` times the squared weights."""

    scaler: Scaler
    penalty: float
    subset: int = 0
    intercept_penalty: float = 0.0


def linear_scores(
    models: Sequence[LinearModel], features: Column | str = "features"
) -> Column:
    """An array with each model's output for the row."""

    @F.arrow_udf("array<double>")
    def scores(column: pa.Array) -> pa.Array:
        values = to_matrix(column, len(models[0].weights))
        with np.errstate(invalid="ignore"):
            return to_list_array(
                np.column_stack(
                    [m.scaler.apply(values) @ m.weights + m.intercept for m in models]
                )
            )

    return scores(features)


def _build_design_matrix(values: np.ndarray, scaler: Scaler) -> np.ndarray:
    return np.column_stack([scaler.apply(values), np.ones(len(values))])


def _validate_feature_count(scaler: Scaler) -> int:
    if len(scaler.mean) > MAX_FEATURES:
        raise ValueError(
            f"a linear model takes at most {MAX_FEATURES} features, not {len(scaler.mean)}"
        )
    return len(scaler.mean)


def fit_ridge(
    rows: DataFrame, scaler: Scaler, targets: Sequence[str], penalty: float
) -> tuple[list[LinearModel], list[float]]:
    """Each target's model and mean, from one pass.

    A model minimises summed squared error plus ``penalty`` times its squared weights; the intercept is free.
    """
    return fit_ridge_per_subset(
        rows.withColumn("subsets", F.array(F.lit(0))), [scaler], targets, penalty
    )[0]


def fit_ridge_per_subset(
    rows: DataFrame, scalers: Sequence[Scaler], targets: Sequence[str], penalty: float
) -> list[tuple[list[LinearModel], list[float]]]:
    """``fit_ridge`` for each of the ``subsets`` of the rows, each with its own scaler, still in one pass."""
    width = _validate_feature_count(scalers[0])
    side = width + 1 + len(targets)

    def pair_products(batches: Batches) -> Iterator[np.ndarray]:
        """The products of all pairs among the features, the constant and the targets. Half of them is enough."""
        upper = np.triu_indices(side)
        for batch in batches:
            values = to_matrix(batch["features"], width)
            outcomes = np.column_stack([batch[name].to_numpy() for name in targets])
            with np.errstate(invalid="ignore"):
                tables = (
                    np.hstack(
                        [
                            _build_design_matrix(values[members], scaler),
                            outcomes[members],
                        ]
                    )
                    for scaler, members in zip(
                        scalers,
                        group_rows_by_subset(batch["subsets"], len(scalers)),
                        strict=True,
                    )
                )
                yield np.concatenate([(table.T @ table)[upper] for table in tables])

    def solve(
        scaler: Scaler, sums: np.ndarray
    ) -> tuple[list[LinearModel], list[float]]:
        products, (first, second) = np.zeros((side, side)), np.triu_indices(side)
        products[first, second] = products[second, first] = sums
        gram, moments = np.hsplit(products[: width + 1], [width + 1])
        n_rows = gram[-1, -1]
        if not n_rows:
            raise DataCheckError("no training row has all of: " + ", ".join(targets))
        if not np.isfinite(sums).all():
            raise DataCheckError(
                "a scaled feature or a target of a training row is not finite"
            )
        solutions = np.linalg.solve(
            gram + np.diag([penalty] * width + [0.0]), moments
        ).T
        models = [
            LinearModel(scaler, solution[:-1].tolist(), float(solution[-1]))
            for solution in solutions
        ]
        return models, (moments[-1] / n_rows).tolist()

    size = len(scalers) * side * (side + 1) // 2
    totals = sum_over_partitions(
        rows.select("features", "subsets", *targets), size, pair_products
    )
    return list(map(solve, scalers, np.split(totals, len(scalers))))


def fit_logistic(
    rows: DataFrame, problems: Sequence[LogisticProblem], tolerance: float = 1e-6
) -> list[LinearModel]:
    """Solve all problems together on stored rows with ``features``, the 0/1 ``label`` and ``subsets``.

    It stops once no coefficient moves by ``tolerance``; the error left is then about its square. A subset
    needs both labels unless its intercept is penalised.
    """
    width = _validate_feature_count(problems[0].scaler)
    penalties = np.array(
        [
            [problem.penalty] * width + [problem.intercept_penalty]
            for problem in problems
        ]
    )
    rows = rows.select("features", "label", "subsets")
    derivatives = (
        _compute_loss_derivatives_jvm
        if len(problems) == 1 and width <= MAX_JVM_MODEL_WIDTH
        else _compute_loss_derivatives
    )

    accepted = np.zeros_like(penalties)
    steps = np.zeros_like(penalties)
    best = np.full(len(problems), np.inf)
    for _ in range(MAX_ITERATIONS):
        trial = accepted + steps
        losses, gradients, hessians = derivatives(rows, problems, trial)
        objectives = losses + (penalties * trial**2).sum(axis=1) / 2
        for index, objective in enumerate(objectives):
            if objective > best[index] * (1 + 1e-12):
                steps[index] /= 2
                continue
            accepted[index], best[index] = trial[index], objective
            curvature = hessians[index] + np.diag(penalties[index])
            steps[index] = -np.linalg.solve(
                curvature, gradients[index] + penalties[index] * trial[index]
            )
        if np.abs(steps).max() < tolerance:
            return [
                LinearModel(problem.scaler, solution[:-1].tolist(), float(solution[-1]))
                for problem, solution in zip(problems, accepted + steps, strict=True)
            ]
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_ITERATIONS} passes"
    )


def _compute_loss_derivatives(
    rows: DataFrame, problems: Sequence[LogisticProblem], coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One pass: each problem's summed log-loss with its gradient and Hessian."""
    n_problems, size = coefficients.shape

    def derivatives(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            values = to_matrix(batch["features"], size - 1)
            labels = batch["label"].to_numpy()
            subsets = group_rows_by_subset(
                batch["subsets"], max(problem.subset for problem in problems) + 1
            )
            parts = []
            for problem, trial in zip(problems, coefficients, strict=True):
                members = subsets[problem.subset]
                design = _build_design_matrix(values[members], problem.scaler)
                y = labels[members]
                z = design @ trial
                p = np.exp(-np.logaddexp(0, -z))
                loss = np.logaddexp(0, z * (1 - 2 * y)).sum()
                parts += [
                    [loss],
                    design.T @ (p - y),
                    ((design.T * (p * (1 - p))) @ design).ravel(),
                ]
            yield np.concatenate(parts)

    sums = sum_over_partitions(
        rows, n_problems * (1 + size + size**2), derivatives
    ).reshape(n_problems, -1)
    return (
        sums[:, 0],
        sums[:, 1 : size + 1],
        sums[:, size + 1 :].reshape(n_problems, size, size),
    )


def _compute_loss_derivatives_jvm(
    rows: DataFrame, problems: Sequence[LogisticProblem], coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same sums for one problem, in the JVM. Numbers are passed as arrays, so every pass reuses its code."""
    (problem,), size = problems, coefficients.shape[1]
    numbers = {
        "w": coefficients[0],
        "mean": problem.scaler.mean,
        "scale": problem.scaler.scale,
    }
    design = [
        *(
            f"coalesce(nanvl((features[{i}] - mean[{i}]) / scale[{i}], 0D), 0D)"
            for i in range(size - 1)
        ),
        "1D",
    ]
    scored = (
        rows.filter(F.array_contains("subsets", problem.subset))
        .withColumns(
            {name: double_array_literal(values) for name, values in numbers.items()}
        )
        .withColumn(
            "z", F.expr(" + ".join(f"{x} * w[{i}]" for i, x in enumerate(design)))
        )
        .withColumn("p", sigmoid("z"))
    )
    terms = [
        *(f"{x} * (p - label)" for x in design),
        *(f"{x} * {y} * p * (1 - p)" for x in design for y in design),
    ]
    sums = np.array(
        scored.agg(
            F.sum(logit_loss("z", "label")), *(F.expr(f"sum({t})") for t in terms)
        ).collect(),
        float,
    )
    sums = np.nan_to_num(sums)
    return sums[:, 0], sums[:, 1 : size + 1], sums[:, size + 1 :].reshape(1, size, size)
