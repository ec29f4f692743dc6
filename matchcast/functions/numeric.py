"""Numeric column expressions that propagate nulls."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LOGIT_EPSILON = 1e-9


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Return false for NaN and infinities, and null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``, preserving nulls. ``least``/``greatest`` alone would replace null with a bound."""
    return F.when(
        F.isnotnull(value), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def clip_probability(p: Column | str, epsilon: float) -> Column:
    return clip(p, epsilon, 1 - epsilon)


def sigmoid(z: Column | str) -> Column:
    return 1 / (1 + F.exp(F.negative(z)))


def logit(p: Column | str) -> Column:
    """Return the log-odds, clipping the probability so that 0 and 1 give finite results."""
    clipped = clip_probability(p, LOGIT_EPSILON)
    return F.log(clipped / (1 - clipped))


def log_loss(p: Column | str, label: Column | str) -> Column:
    """Return the negative natural log of the probability predicted for the true label."""
    p = as_column(p)
    return -F.log(F.when(as_column(label) == 1, p).otherwise(1 - p))


def logit_loss(z: Column | str, label: Column | str) -> Column:
    """Compute ``log_loss(sigmoid(z), label)`` without overflow or clipping, even for very large ``z``."""
    negative_margin = as_column(z) * (1 - 2 * as_column(label))
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def double_array_literal(values: Sequence | np.ndarray) -> Column:
    """Build a single literal from a vector or matrix. ``F.lit`` would create one expression per element."""
    array = np.asarray(values, dtype=float)
    return F.from_json(
        F.lit(json.dumps(array.tolist())),
        "array<" * array.ndim + "double" + ">" * array.ndim,
    )
