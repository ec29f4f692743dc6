"""Vectorized exact intersection sizes between one set and a block of sets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from matchcast.llm.texts import sizes_to_offsets, offsets_to_segment_ids

# A shingle found in at least 1/N of the sets gets a dense indicator row, which is faster to sum than its posting list.
DENSE_THRESHOLD_DIVISOR = 16


def _flatten_shingles(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = sets["shingles"].combine_chunks()
    return column.flatten().to_numpy(), sizes_to_offsets(
        column.value_lengths().to_numpy()
    )


class ShingleIndex:
    """An inverted index over rows with a ``component``, a ``size``, and the ``shingles`` that other sets may share."""

    def __init__(self, sets: pa.Table):
        shingles, offsets = _flatten_shingles(sets)
        order = np.argsort(shingles)
        self.sizes = sets["size"].to_numpy()
        self.components = sets["component"].to_numpy()
        self.holders = offsets_to_segment_ids(offsets)[order]
        self.distinct, self.firsts, self.counts = np.unique(
            shingles[order], return_index=True, return_counts=True
        )
        self.is_dense = self.counts * DENSE_THRESHOLD_DIVISOR >= len(sets)
        self.dense_row = np.cumsum(self.is_dense) - 1
        self.flags = np.zeros((self.is_dense.sum(), len(sets)), np.uint8)
        dense_mask = np.repeat(self.is_dense, self.counts)
        self.flags[
            np.repeat(self.dense_row, self.counts)[dense_mask], self.holders[dense_mask]
        ] = 1

    def intersections(self, shingles: np.ndarray) -> np.ndarray:
        """Count how many of the given distinct shingles each indexed set contains."""
        indices = np.searchsorted(self.distinct, shingles).clip(
            max=len(self.distinct) - 1
        )
        indices = indices[self.distinct[indices] == shingles]
        dense = indices[self.is_dense[indices]]
        sparse = indices[~self.is_dense[indices]]
        offsets = sizes_to_offsets(self.counts[sparse])
        postings = self.holders[
            np.arange(offsets[-1])
            + np.repeat(self.firsts[sparse] - offsets[:-1], self.counts[sparse])
        ]
        dense_counts = self.flags[self.dense_row[dense]].sum(axis=0, dtype=np.int32)
        return dense_counts + np.bincount(postings, minlength=len(self.sizes))

    def links(
        self,
        sets: pa.Table,
        is_similar: Callable[[np.ndarray, int, np.ndarray], np.ndarray],
    ) -> pa.Table:
        """Return ``component``, ``hub_component`` edges that connect each input set to all similar indexed sets.

        Components are merged as edges are found, so there are fewer edges than sets, however many pairs are similar.
        """
        (shingles, offsets), labels, edges = (
            _flatten_shingles(sets),
            self.components.copy(),
            [],
        )
        queries = np.split(shingles, offsets[1:])[:-1]
        for component, size, query in zip(
            sets["component"].to_pylist(),
            sets["size"].to_pylist(),
            queries,
            strict=True,
        ):
            if len(
                matches := np.unique(
                    labels[is_similar(self.intersections(query), size, self.sizes)]
                )
            ):
                edges += [
                    (component, other)
                    for other in matches.tolist()
                    if other != component
                ]
                labels[np.isin(labels, matches)] = component
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T),
            ["component", "hub_component"],
        )
