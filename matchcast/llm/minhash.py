"""Shingle sets and one-permutation MinHash signatures, vectorised over a batch of texts."""

import numpy as np

from matchcast.llm.texts import (
    ODD_MULTIPLIER,
    Texts,
    offsets_to_segment_ids,
    splitmix64,
)

PROBES_PER_STEP = 16
HALF_HASH_BITS = np.uint64(32)


def compute_shingle_sets(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, along with the per-text offsets.

    A text with fewer than ``shingle_words`` words has one shingle, and a text with no words has none.
    """
    words = texts.lowered().words()
    hashes = words.hashes()
    positions = np.arange(len(words.rows))
    remaining = words.bounds[words.rows + 1] - positions
    shingles = hashes.copy()
    for offset in range(1, shingle_words):
        extended = splitmix64(shingles[:-offset]) + hashes[offset:]
        np.copyto(shingles[:-offset], extended, where=remaining[:-offset] > offset)
    is_valid = (remaining >= shingle_words) | (positions == words.bounds[words.rows])
    shingles = splitmix64(shingles[is_valid])
    rows = words.rows[is_valid]
    text_indices = np.arange(len(texts) + 1)
    for text_shingles in np.split(shingles, np.searchsorted(rows, text_indices)):
        text_shingles.sort()
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[is_first], np.searchsorted(rows[is_first], text_indices)


def _hash_to_bin(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> HALF_HASH_BITS) * np.uint64(n_bins) >> HALF_HASH_BITS).astype(
        np.int64
    )


def compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return each set's minimum hash in each of ``n_bins`` ranges of one permutation, or zeros for an empty set.

    An empty bin copies the first non-empty bin in its probe sequence, which is the same for all sets (optimal
    densification; Shrivastava, 2017). Two sets then match in any bin with probability equal to their Jaccard
    similarity.
    """
    flat_bins = offsets_to_segment_ids(offsets) * n_bins + _hash_to_bin(
        shingles, n_bins
    )
    min_indices = np.flatnonzero(np.diff(flat_bins, prepend=-1))
    signatures = np.zeros((len(offsets) - 1, n_bins), np.uint64)
    filled = np.zeros((len(offsets) - 1, n_bins), bool)
    signatures.flat[flat_bins[min_indices]], filled.flat[flat_bins[min_indices]] = (
        shingles[min_indices],
        True,
    )
    rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    attempts = np.arange(1, PROBES_PER_STEP + 1, dtype=np.uint64)
    while len(rows):
        probes = _hash_to_bin(
            splitmix64(
                np.arange(n_bins, dtype=np.uint64)[:, None] << HALF_HASH_BITS | attempts
            ),
            n_bins,
        )[empty_bins]
        hits = filled[rows[:, None], probes]
        found = hits.any(axis=1)
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probes[found, hits[found].argmax(axis=1)]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        attempts = attempts + np.uint64(PROBES_PER_STEP)
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per set and band, hashed from the band number and the band's signature values."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * np.uint64(ODD_MULTIPLIER)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys + values)
    return keys
