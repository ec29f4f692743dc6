"""Maximal-scoring segments of a score sequence and their statistical significance.

If the expected score is negative, the number of segments that reach a score ``s`` by chance in ``n`` steps is Poisson
with mean ``K * n * exp(-lambda * s)``, so the top score follows an extreme value distribution (Karlin and Altschul,
1990).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from matchcast.llm.texts import offsets_to_segment_ids

NO_INDEX = -1


class Segments(NamedTuple):
    """Segment ``i`` covers ``starts[i]:ends[i]``; sequence ``j`` has the segments ``bounds[j]:bounds[j + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    bounds: np.ndarray


def _merge_runs(runs: Iterator[tuple[int, int, int, int]]) -> Iterator[tuple[int, int]]:
    """Merge the positive-score runs of one sequence into maximal segments with the Ruzzo-Tompa algorithm.

    Each run is a start, an end and the cumulative score at both. It is merged with the nearest earlier segment that has
    a lower starting total, and everything in between, if its own ending total is higher. Each segment stores a back
    pointer to that nearest segment, so no segment is skipped twice.
    """
    stack: list[tuple[int, int, int, int, int]] = []
    for start, end, start_total, end_total in runs:
        prev_idx = len(stack) - 1
        while True:
            while prev_idx != NO_INDEX and stack[prev_idx][2] >= start_total:
                prev_idx = stack[prev_idx][4]
            if prev_idx == NO_INDEX or stack[prev_idx][3] >= end_total:
                break
            merge_idx = prev_idx
            start, _, start_total, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, end, start_total, end_total, prev_idx))
    return (segment[:2] for segment in stack)


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Find all maximal segments of concatenated integer sequences in linear time (Ruzzo and Tompa, 1999).

    These are a sequence's highest-scoring segment and, recursively, those to its left and right, as long as the score
    is positive. No segment has a prefix or suffix that sums to 0, so ties resolve to the shorter segments.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores, dtype=np.int64)])
    is_positive = scores > 0
    continues_run = np.zeros(len(scores) + 1, bool)
    continues_run[1:-1] = is_positive[1:] & is_positive[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(is_positive & ~continues_run[:-1])
    ends = np.flatnonzero(is_positive & ~continues_run[1:]) + 1
    runs = np.column_stack([starts, ends, prefix_sums[starts], prefix_sums[ends]])
    runs_by_sequence = np.split(runs, np.unique(np.searchsorted(starts, offsets)))
    segments = [
        segment
        for sequence_runs in runs_by_sequence
        for segment in _merge_runs(sequence_runs.tolist())
    ]
    starts, ends = np.array(segments, np.int64).reshape(-1, 2).T
    return Segments(
        starts,
        ends,
        prefix_sums[ends] - prefix_sums[starts],
        np.searchsorted(starts, offsets),
    )


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of segment scores, with Karlin-Altschul parameters ``rate`` (K) and ``decay`` (lambda)."""

    rate: float = 1.0
    decay: float = 1.0

    @classmethod
    def fit(cls, n_steps: int, n_segments: int, total_score: float) -> "ExtremeValues":
        """Fit by maximum likelihood on the maximal segments of background sequences (Altschul et al., 2001).

        Adds a pseudocount of one segment with score 1, so without observations the decay is that of true log-odds.
        """
        return cls(
            (n_segments + 1) / (n_steps + 1), (n_segments + 1) / (total_score + 1)
        )

    def log_expected(self, scores: np.ndarray, n_steps: np.ndarray) -> np.ndarray:
        """Return the log E-value, the log expected count of segments scoring this high by chance in ``n_steps``."""
        return np.log(self.rate * n_steps) - self.decay * scores

    def surprise(
        self, scores: np.ndarray, offsets: np.ndarray, n_steps: np.ndarray
    ) -> np.ndarray:
        """Return the approximate negative log p-value of each sequence's segments, or 0 if it has none.

        The probability of ``r`` segments scoring as high as the r-th best is at most ``E ** r / r!``. The most
        significant ``r`` is used, doubling the probability for each additional segment to correct for multiple testing.
        """
        sequence_ids = offsets_to_segment_ids(offsets)
        rank = np.arange(len(scores)) - offsets[sequence_ids] + 1
        log_factorials = np.cumsum(np.log(np.arange(1, rank.max(initial=0) + 1)))
        log_e_values = self.log_expected(
            scores[np.lexsort((-scores, sequence_ids))], n_steps[sequence_ids]
        )
        min_log_p = np.full(len(n_steps), np.inf)
        np.minimum.at(
            min_log_p,
            sequence_ids,
            rank * log_e_values - log_factorials[rank - 1] + (rank - 1) * math.log(2),
        )
        return np.logaddexp(0, -min_log_p)
