"""K2-treap (Brisaboa et al., 2014): a compressed quadtree of weighted points with top-k search over its rows.

Each node covers a square grid cell and stores the cell's maximum-weight point not already stored by an ancestor, so its
weight is an upper bound for its subtree. Nodes are numbered in level order and have no pointers: a 4-bit mask marks the
quadrants with children, coordinates are relative to the cell, and weights are delta-encoded against the parent.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from matchcast.llm.bit_planes import (
    WORD_BITS,
    max_bit_length,
    from_bit_planes,
    to_bit_planes,
)
from matchcast.llm.texts import factorize

EMPTY, ROOT = 0, 1
# Each search step bisects this many of the highest-bound ranges, or this fraction of the frontier if that is larger.
RANGES_PER_STEP, SHARE_PER_STEP = 64, 1 / 3


class _Ranges(NamedTuple):
    """Disjoint ranges of ``2 ** level`` columns starting at ``first``, one per row of each array.

    For each query row, ``nodes`` holds the cell where that row intersects the range and ``tops`` holds the node's
    weight rank. ``bounds`` is an upper bound on the score of any column in the range.
    """

    first: np.ndarray
    level: np.ndarray
    nodes: np.ndarray
    tops: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "_Ranges":
        return _Ranges(*(field[indices] for field in self))


def _z_order_codes(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    """Compute Z-order (Morton) codes. Sorting by them makes the points of every cell contiguous."""
    interleave_table = np.zeros(1, np.int64)
    for bit in range(height):
        interleave_table = np.concatenate(
            [interleave_table, interleave_table | 1 << 2 * bit]
        )
    return interleave_table[rows] << 1 | interleave_table[columns]


@dataclass(frozen=True)
class K2Treap:
    """Stores each node's child mask (``quadrants``), point position (``offsets``) and weight rank delta (``drops``).

    The grid has side length ``2 ** height``. Node 0 is the sentinel for empty cells, counted first in ``level_sizes``.
    """

    height: int
    n_columns: int
    weights: np.ndarray
    level_sizes: np.ndarray
    quadrants: np.ndarray
    offsets: np.ndarray
    drops: np.ndarray

    @classmethod
    def build(
        cls, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> "K2Treap":
        """Build a treap from one or more distinct points with non-negative integer weights."""
        height = max(max_bit_length(rows), max_bit_length(columns))
        weight_codes, unique_weights = factorize(weights)
        sorted_weights, ranks = np.unique(
            unique_weights.to_numpy(), return_inverse=True
        )
        z_codes = _z_order_codes(rows, columns, height)
        order = np.argsort(z_codes)
        z_codes = z_codes[order]
        keys = ranks[weight_codes[order]] << 32 | order
        del weight_codes, order

        parent_cells = np.zeros(1, np.int64)
        parent_ranks = np.full(1, len(sorted_weights) - 1)
        quadrants = []
        offsets = [np.zeros(1, np.int64)]
        rank_deltas = [np.zeros(1, np.int32)]
        for level in range(height, -1, -1):
            cells = z_codes >> 2 * level
            cell_starts = np.flatnonzero(np.diff(cells, prepend=-1))
            max_keys = np.maximum.reduceat(keys, cell_starts)
            remaining = keys != np.repeat(
                max_keys, np.diff(cell_starts, append=len(keys))
            )
            z_codes = z_codes[remaining]
            keys = keys[remaining]

            cells = cells[cell_starts]
            node_ranks = max_keys >> 32
            points = max_keys & 0xFFFFFFFF
            cell_mask = (1 << level) - 1
            parents = np.searchsorted(parent_cells, cells >> 2)
            quadrants.append(
                np.bincount(parents, 1 << (cells & 3), len(parent_cells)).astype(
                    np.uint8
                )
            )
            offsets.append(
                (rows[points].astype(np.int64) & cell_mask) << level
                | columns[points] & cell_mask
            )
            rank_deltas.append((parent_ranks[parents] - node_ranks).astype(np.int32))
            parent_cells, parent_ranks = cells, node_ranks

        quadrants = [
            np.zeros(1, np.uint8),
            *quadrants[1:],
            np.zeros(len(parent_cells), np.uint8),
        ]
        level_sizes = np.array([len(level) for level in rank_deltas])
        fields = map(np.concatenate, (quadrants, offsets, rank_deltas))
        return cls(
            height,
            int(columns.max()) + 1,
            sorted_weights.astype(np.int64),
            level_sizes,
            *fields,
        )

    def to_bytes(self) -> bytes:
        """Serialise the treap, bit-packing each level's fields. The deep levels hold most nodes but need few bits."""
        level_offsets = np.cumsum(self.level_sizes)[:-1]
        parts = [np.array([self.height, self.n_columns]), self.weights]
        parts += [
            level
            for field in (self.quadrants, self.offsets, self.drops)
            for level in np.split(field, level_offsets)
        ]
        shapes = np.array(
            [(len(part), max_bit_length(part)) for part in parts], np.uint64
        )
        packed = (
            to_bit_planes(part, int(n_bits))
            for part, (_, n_bits) in zip(parts, shapes, strict=True)
        )
        return b"".join(
            words.tobytes() for words in (np.uint64(len(parts)), shapes, *packed)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "K2Treap":
        words = np.frombuffer(data, np.uint64)
        position, parts = 1 + 2 * int(words[0]), []
        for n, n_bits in words[1:position].reshape(-1, 2).tolist():
            words_per_plane = -(-n // WORD_BITS)
            parts.append(
                from_bit_planes(
                    words[position : position + n_bits * words_per_plane].reshape(
                        n_bits, words_per_plane
                    ),
                    n,
                )
            )
            position += n_bits * words_per_plane
        (height, n_columns), n_levels = parts[0].tolist(), len(parts) // 3
        quadrants, offsets, rank_deltas = (
            parts[start : start + n_levels] for start in range(2, len(parts), n_levels)
        )
        return cls(
            height,
            n_columns,
            parts[1].astype(np.int64),
            np.array([len(level) for level in rank_deltas]),
            np.concatenate(quadrants),
            np.concatenate(offsets, dtype=np.int64, casting="unsafe"),
            np.concatenate(rank_deltas, dtype=np.int32, casting="unsafe"),
        )

    def best_columns(
        self, rows: np.ndarray, row_weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` columns with positive scores, and their scores. Ties go to the lower column index.

        A column's score is the sum of its weights in the given distinct ``rows``, scaled by non-negative ``row_weights``.
        The search traverses all rows together, best-first, expanding the column ranges with the highest upper bounds.
        Visited points are scored immediately, and the search stops when no bound reaches the k-th highest score so far.
        """
        scores = np.zeros(self.n_columns + 1, np.int64)
        root = np.full((1, len(rows)), ROOT)
        to_visit = (
            np.zeros(1, np.int64),
            np.full(1, self.height),
            root,
            np.full_like(root, len(self.weights) - 1),
        )
        frontier = self._visit(*to_visit, rows, row_weights, scores)
        threshold = 1
        while True:
            if len(candidate_scores := scores[scores >= threshold]) >= k:
                threshold = np.partition(candidate_scores, -k)[-k]
            candidate_ranges = np.flatnonzero(frontier.bounds >= threshold)
            if not len(candidate_ranges):
                break
            candidate_ranges = candidate_ranges[
                np.argsort(-frontier.bounds[candidate_ranges])
            ]
            to_expand, deferred = np.split(
                candidate_ranges,
                [max(RANGES_PER_STEP, int(SHARE_PER_STEP * len(candidate_ranges)))],
            )
            to_visit = self._halves(
                frontier.take(to_expand[np.argsort(frontier.first[to_expand])]), rows
            )
            visited = self._visit(*to_visit, rows, row_weights, scores)
            frontier = _Ranges(
                *map(np.concatenate, zip(frontier.take(deferred), visited, strict=True))
            )
        top_columns = np.flatnonzero(scores >= threshold)
        top_columns = top_columns[np.argsort(-scores[top_columns], kind="stable")[:k]]
        return top_columns, scores[top_columns]

    @cached_property
    def _first_child(self) -> np.ndarray:
        """Index of each node's first child, derived from the number of set quadrant bits before the node."""
        n_children = np.bitwise_count(self.quadrants)
        return ROOT + 1 + np.cumsum(n_children, dtype=np.int32) - n_children

    def _halves(self, ranges: _Ranges, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bisect each range and descend to every query row's child nodes in the left and right halves."""
        level, half = ranges.level - 1, np.arange(2)
        quadrant = (rows >> level[:, None] & 1).astype(np.uint8)[
            :, None
        ] * 2 + half.astype(np.uint8)[:, None]
        child_mask = self.quadrants.take(ranges.nodes)[:, None]
        sibling_offset = np.bitwise_count(child_mask & (1 << quadrant) - 1)
        nodes = (self._first_child.take(ranges.nodes)[:, None] + sibling_offset) * (
            child_mask >> quadrant & 1
        )
        node_ranks = ranges.tops[:, None] - self.drops.take(nodes)
        starts = ranges.first[:, None] + (half << level[:, None])
        return (
            starts.ravel(),
            level.repeat(2),
            nodes.reshape(-1, len(rows)),
            node_ranks.reshape(-1, len(rows)),
        )

    def _visit(
        self,
        starts: np.ndarray,
        level: np.ndarray,
        nodes: np.ndarray,
        node_ranks: np.ndarray,
        rows: np.ndarray,
        row_weights: np.ndarray,
        scores: np.ndarray,
    ) -> _Ranges:
        """Add each node's point to ``scores`` if it lies in the query row, and return the ranges with upper bounds.

        A range with no children left in any query row is fully scored and gets a bound of 0.
        """
        shift = level[:, None]
        cell_mask = (1 << level) - 1
        offsets = self.offsets.take(nodes)
        weights = self.weights.take(node_ranks)
        row_in_cell = rows & cell_mask[:, None]
        range_idx, row_idx = np.nonzero(
            (offsets >> shift == row_in_cell) & (nodes != EMPTY)
        )
        np.add.at(
            scores,
            starts[range_idx] + (offsets[range_idx, row_idx] & cell_mask[range_idx]),
            row_weights[row_idx] * weights[range_idx, row_idx],
        )

        row_quadrants = np.where(
            row_in_cell > cell_mask[:, None] >> 1, np.uint8(0b1100), np.uint8(0b0011)
        )
        subtree_bounds = (
            weights * (self.quadrants.take(nodes) & row_quadrants != 0)
        ) @ row_weights
        range_edges = np.minimum(
            np.column_stack([starts, starts + cell_mask + 1]).ravel(), self.n_columns
        )
        max_partial_scores = np.maximum.reduceat(scores, range_edges)[::2]
        return _Ranges(
            starts,
            level,
            nodes,
            node_ranks,
            np.where(subtree_bounds > 0, subtree_bounds + max_partial_scores, 0),
        )
