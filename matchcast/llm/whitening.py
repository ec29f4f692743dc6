"""PCA whitening of embeddings using an exact covariance matrix.

Vectors are quantized by rounding down to an integer grid. Each task computes an exact Gram matrix from bit planes, the
partial results are tree-aggregated, and the total is centred in integer arithmetic. The covariance is therefore rounded
only once, just before the eigendecomposition: it is independent of the partitioning, and a large mean causes no loss of
precision. Vectors are never shuffled; tasks emit only partial sums whose size depends on the dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.matrices import to_list_array, to_matrix
from matchcast.llm.bit_planes import compute_gram_matrix
from matchcast.llm.tasks import limit_batch_bytes, iter_row_slices, with_arrow_columns
from matchcast.models.sums import Batches, sum_over_partitions

# At this dimension, one task's partial sums take 112 MiB.
MAX_DIMENSIONS = 2_048
# Quantized values are clipped to this magnitude so that the difference of any two fits in a 64-bit integer.
MAX_INTEGER_VALUE = 2**61
# Eigenvalues below this fraction of the largest are indistinguishable from rounding error.
MIN_EIGENVALUE_RATIO = 1e-11
# Exact sums are split into digits of this width for aggregation; a double can sum half a billion without rounding.
DIGIT_BITS, N_DIGITS = 24, 7


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each vector element ``c`` to the integer ``floor(steps * c) + offset``."""

    steps: int = 64
    offset: int = 0

    def values(self, vectors: pa.Array, dimensions: int) -> np.ndarray:
        max_abs = MAX_INTEGER_VALUE / self.steps
        clipped = np.clip(
            to_matrix(vectors, dimensions).astype(np.float64), -max_abs, max_abs
        )
        return np.floor(self.steps * clipped).astype(np.int64) + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform: the vector count ``n``, the exact ``sums``, and the leading covariance eigenpairs.

    ``components`` has one unit-norm column per eigenvalue, in descending eigenvalue order. Each column's sign is chosen
    so that its largest-magnitude element is positive.
    """

    grid: QuantizationGrid
    n: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / self.total_variance

    def apply(self, vectors: pa.Array) -> list[pa.Array]:
        """Return the whitened vectors and the per-vector sum of ``(n * x - sums) ** 2``."""
        mean_floor, remainder = np.array(
            [divmod(total, self.n) for total in self.sums], np.int64
        ).T
        shifted = self.grid.values(vectors, len(self.sums)) - mean_floor
        centred = shifted - remainder / self.n
        # Wrapping int64 arithmetic is exact whenever the result fits; the floating-point sum detects overflow.
        deviation = ((self.n * shifted - remainder) ** 2).sum(axis=1)
        overflow_mask = (deviation < 0) | (
            ((self.n * centred) ** 2).sum(axis=1) > 1.5 * 2**63
        )
        whitened = centred @ self.components / np.sqrt(self.eigenvalues)
        return [to_list_array(whitened), pa.array(deviation, mask=overflow_mask)]


def _is_valid_vector(vector_col: str) -> Column:
    """Return a predicate that is false or null for null or empty vectors, or any with a null or non-finite element."""
    max_abs = F.greatest(F.array_max(vector_col), -F.array_min(vector_col))
    return ~F.array_contains(vector_col, float("nan")) & (max_abs < float("inf"))


def _compute_scatter_matrix(
    vectors: DataFrame, dimensions: int, grid: QuantizationGrid
) -> np.ndarray:
    """Sum ``compute_gram_matrix`` over all partitions and return the full symmetric matrix."""
    i, j = np.triu_indices(dimensions + 1)

    def partial_sums(batches: Batches) -> Iterator[np.ndarray]:
        blocks = (
            batch[0][rows] for batch in batches for rows in iter_row_slices(batch[0])
        )
        gram = sum(
            (compute_gram_matrix(grid.values(block, dimensions)) for block in blocks),
            np.zeros(len(i), object),
        )
        digits = np.zeros((N_DIGITS, len(i)))
        for pos in range(N_DIGITS - 1):
            digits[pos], gram = gram & ((1 << DIGIT_BITS) - 1), gram >> DIGIT_BITS
        digits[-1] = gram
        yield digits.ravel()

    totals = (
        sum_over_partitions(vectors, N_DIGITS * len(i), partial_sums)
        .astype(np.int64)
        .reshape(N_DIGITS, -1)
    )
    scatter = np.zeros((dimensions + 1, dimensions + 1), object)
    scatter[i, j] = scatter[j, i] = sum(
        digit.astype(object) << DIGIT_BITS * pos for pos, digit in enumerate(totals)
    )
    return scatter


def fit_whitening(
    embeddings: DataFrame,
    n_components: int = 32,
    vector_col: str = "embedding",
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors, including duplicates.

    A vector is valid if it is non-null and non-empty, contains only finite numbers, and has the most common length of
    such vectors (ties go to the greater length). Zero-variance directions cannot be whitened, so the model has fewer
    than ``n_components`` components if the vectors span fewer dimensions, and none for empty input or a single distinct
    vector. Repeated eigenvalues get an arbitrary but deterministic orthonormal basis.
    """
    limit_batch_bytes(embeddings.sparkSession)
    valid_df = embeddings.select(F.col(vector_col).alias("vector")).filter(
        _is_valid_vector("vector")
    )
    mode = (
        valid_df.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), F.desc("size"))
        .first()
    )
    if not mode:
        return WhiteningModel(grid, 0, (), np.zeros(0), np.zeros((0, 0)), 0.0)
    if mode.size > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have at most {MAX_DIMENSIONS} entries, not {mode.size}"
        )

    scatter = _compute_scatter_matrix(
        valid_df.filter(F.size("vector") == mode.size), mode.size, grid
    )
    n, sums = scatter[-1, -1], scatter[-1, :-1]
    centred = n * scatter[:-1, :-1] - np.outer(sums, sums)
    eigvals, eigvecs = np.linalg.eigh((centred / n**2).astype(np.float64))
    leading = np.flatnonzero(eigvals > MIN_EIGENVALUE_RATIO * eigvals[-1])[::-1][
        :n_components
    ]
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(mode.size)])
    return WhiteningModel(
        grid,
        n,
        tuple(sums),
        eigvals[leading],
        (eigvecs * signs)[:, leading],
        centred.trace() / n**2,
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Filter to valid vectors of the fitted length, and add or replace the ``whitened`` and ``deviation`` columns.

    ``whitened`` has one value per component. ``deviation`` is the exact squared distance from the mean in grid units,
    times ``n`` squared. It is null on 64-bit overflow, which starts to occur at tens of millions of vectors.
    """
    valid_df = embeddings.filter(
        _is_valid_vector(vector_col) & (F.size(vector_col) == len(model.sums))
    )
    return with_arrow_columns(
        valid_df,
        "whitened array<double>, deviation long",
        model.apply,
        F.col(vector_col),
    )


def identity_error(
    embeddings: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    This checks numerical accuracy on the training data and drift on other data. Returns 0 if nothing can be whitened.
    """
    valid_df = embeddings.filter(
        _is_valid_vector(vector_col) & (F.size(vector_col) == len(model.sums))
    )
    width = len(model.eigenvalues)

    def compute_moments(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            values = np.column_stack(
                [to_matrix(model.apply(batch[0])[0], width), np.ones(len(batch))]
            )
            yield (values.T @ values).ravel()

    sums = sum_over_partitions(
        valid_df.select(vector_col), (width + 1) ** 2, compute_moments
    ).reshape(width + 1, -1)
    if not sums[-1, -1]:
        return 0.0
    means = sums / sums[-1, -1]
    return float(
        np.abs(
            means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1]) - np.eye(width)
        ).max(initial=0)
    )
