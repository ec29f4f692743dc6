"""Bit-plane encoding of integers: plane ``b`` holds bit ``b`` of every value, packed 64 values per word."""

import numpy as np

WORD_BITS = 64


def max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def to_bit_planes(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Pack non-negative values of shape ``(..., n)`` into zero-padded words of shape ``(..., n_bits, n / 64)``."""
    *batch_shape, n = values.shape
    planes = np.zeros((*batch_shape, n_bits, -(-n // WORD_BITS)), np.uint64)
    downcast = np.ascontiguousarray(values, np.min_scalar_type((1 << n_bits) - 1))
    for bit in range(n_bits):
        planes.view(np.uint8)[..., bit, : -(-n // 8)] = np.packbits(
            downcast & (1 << bit) != 0, axis=-1
        )
    return planes


def from_bit_planes(planes: np.ndarray, n: int) -> np.ndarray:
    """Unpack ``n`` values from bit planes of shape ``(n_bits, words)``."""
    values = np.zeros(n, np.min_scalar_type((1 << len(planes)) - 1))
    for plane in planes[::-1]:
        values += values
        values += np.unpackbits(plane.view(np.uint8), count=n)
    return values


def compute_gram_matrix(values: np.ndarray) -> np.ndarray:
    """Return the row-major upper triangle of ``X.T @ X`` for a non-empty integer matrix with a ones column appended.

    The last column holds the column sums, and the last entry the row count. Entries are exact Python integers.
    Each column is shifted to a minimum of 0 to reduce the number of bit planes. AND and popcount then count the rows
    where bit ``a`` of one column and bit ``b`` of another are both set; each such row contributes ``2 ** (a + b)``.
    """
    mins = np.append(values.min(axis=0), 0)
    shifted = np.vstack([values.T, np.ones(len(values), np.int64)]) - mins[:, None]
    n_bits = max_bit_length(shifted)
    planes = to_bit_planes(shifted, n_bits)
    powers = np.array([1 << exponent for exponent in range(2 * n_bits)], object)

    triangle = []
    for column, column_planes in enumerate(planes):
        popcounts = np.zeros((len(planes) - column, 2 * n_bits), np.int64)
        for bit, plane in enumerate(column_planes):
            popcounts[:, bit : bit + n_bits] += np.bitwise_count(
                plane & planes[column:]
            ).sum(axis=2, dtype=np.uint32)
        triangle.append(popcounts.astype(object) @ powers)

    sums = np.array([row[-1] for row in triangle], object)
    mins = mins.astype(object)
    i, j = np.triu_indices(len(planes))
    return (
        np.concatenate(triangle)
        + mins[i] * sums[j]
        + mins[j] * (sums + len(values) * mins)[i]
    )
