"""Non-recursive suffix array construction by grouping Lyndon prefixes (Baier, "Linear-time suffix sorting", 2016).

A suffix's Lyndon prefix extends to the start of the next smaller suffix. The first phase sorts suffixes into groups
with equal Lyndon prefixes, and the second orders each group by the suffixes that follow those prefixes.
"""

from collections import defaultdict

import numpy as np

NONE = -1


def _compute_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group, identified by its start index in the suffix array, and its previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. A processed suffix
    extends the prefix of its previous smaller suffix, which therefore moves to a new group just above its current one.
    """
    order = np.argsort(symbols, kind="stable")
    group_starts = np.searchsorted(symbols[order], symbols)
    suffix_array = order.tolist()
    ranks = np.argsort(order).tolist()
    groups = group_starts.tolist()
    group_sizes = np.bincount(group_starts, minlength=len(symbols)).tolist()
    prev_smaller = [NONE] * len(symbols)

    def move_to_new_groups(suffixes: list[int]) -> None:
        for suffix in suffixes:
            group_sizes[groups[suffix]] -= 1
            new_rank = groups[suffix] + group_sizes[groups[suffix]]
            old_rank = ranks[suffix]
            displaced = suffix_array[new_rank]
            (
                suffix_array[old_rank],
                suffix_array[new_rank],
                ranks[displaced],
                ranks[suffix],
            ) = (displaced, suffix, old_rank, new_rank)
        for suffix in suffixes:
            groups[suffix] += group_sizes[groups[suffix]]
        for suffix in suffixes:
            group_sizes[groups[suffix]] += 1

    group_end = len(symbols)
    while group_end:
        group_start = groups[suffix_array[group_end - 1]]
        extension_counts: dict[int, int] = {}
        for suffix in sorted(suffix_array[group_start:group_end]):
            candidate = suffix - 1
            while candidate != NONE and groups[candidate] >= group_start:
                candidate = prev_smaller[candidate]
            prev_smaller[suffix] = candidate
            extension_counts[candidate] = extension_counts.get(candidate, 0) + 1
        extension_counts.pop(NONE, None)
        suffixes_by_count = defaultdict(list)
        for suffix, count in extension_counts.items():
            suffixes_by_count[count].append(suffix)
        for count in sorted(suffixes_by_count, reverse=True):
            move_to_new_groups(suffixes_by_count[count])
        group_end = group_start
    return groups, prev_smaller


def build_suffix_array(symbols: np.ndarray) -> list[int]:
    """Return the start positions of all suffixes of a sequence of non-negative integers, in lexicographic order."""
    groups, prev_smaller = _compute_lyndon_groups(np.append(symbols, -1))
    next_free_slot = list(range(len(groups)))
    suffix_array = [len(symbols)] * len(groups)
    # Each sorted suffix is the next smaller suffix of a chain of earlier ones. Entries are set before the loop reads them.
    for sorted_suffix in suffix_array:
        suffix = sorted_suffix - 1
        while suffix != NONE and (group_start := groups[suffix]) != NONE:
            suffix_array[next_free_slot[group_start]] = suffix
            next_free_slot[group_start] += 1
            groups[suffix], suffix = NONE, prev_smaller[suffix]
    return suffix_array[1:]


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, return the length of the longest substring starting there that also occurs elsewhere.

    This is the larger of the suffix's longest common prefix (LCP) lengths with its two neighbours in the suffix array
    (Kasai et al., 2001).
    """
    suffix_array = np.array(build_suffix_array(symbols), np.int64)
    predecessors = np.full(len(symbols), len(symbols))
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    text = [*symbols.tolist(), NONE]
    lcp_lengths = []
    lcp = 0
    for suffix, predecessor in enumerate(predecessors.tolist()):
        lcp = max(lcp - 1, 0) if predecessor < len(symbols) else 0
        while text[suffix + lcp] == text[predecessor + lcp]:
            lcp += 1
        lcp_lengths.append(lcp)
    repeat_lengths = np.array(lcp_lengths, np.int64)
    repeat_lengths[suffix_array[:-1]] = np.maximum(
        repeat_lengths[suffix_array[:-1]], repeat_lengths[suffix_array[1:]]
    )
    return repeat_lengths
