"""Executor-side helpers for ``repeats``: content-defined chunking and chunk comparison with suffix arrays.

A *window* is a fixed number of consecutive symbols (bytes or word hashes) of a text. Its *anchor* is its minimizer: the
substring of a fixed shorter length with the lowest hash. Equal windows therefore have the same anchor at the same
offset. A *chunk* is a maximal run of windows that share an anchor. Every window belongs to exactly one chunk and can
only be repeated in a chunk with an equal anchor.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from matchcast.llm.suffix_array import NONE, longest_repeat_lengths
from matchcast.llm.texts import (
    ODD_MULTIPLIER,
    Texts,
    factorize,
    offsets_to_segment_ids,
    splitmix64,
)

POSITION_MASK = np.uint64(0xFFFFFFFF)


class Window(NamedTuple):
    """A window of ``length`` symbols with an anchor of ``core`` symbols. The maximum ``dtype`` value is reserved."""

    length: int
    core: int
    dtype: type = np.uint8

    @classmethod
    def of_bytes(cls, length: int) -> "Window":
        return cls(length, (length + 1) // 2)

    def with_longer_anchor(self) -> "Window":
        return self._replace(core=self.length - (self.length - self.core) // 6)

    def read(self, column: pa.Array) -> Texts:
        """Reinterpret a binary column as sequences of ``dtype`` symbols."""
        raw = Texts.of(column)
        return Texts(
            raw.data.view(self.dtype), raw.bounds // np.dtype(self.dtype).itemsize
        )


def word_symbols(column: pa.Array) -> Texts:
    words = Texts.of(column).words()
    return Texts((words.hashes() >> np.uint64(33)).astype(np.uint32), words.bounds)


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], covered)
        covered = covered + shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, right_size: int) -> np.ndarray:
    combined = left * np.uint64(pow(ODD_MULTIPLIER, right_size, 2**64))
    combined += right
    return combined


def split_into_chunks(texts: Texts, window: Window) -> dict[str, np.ndarray]:
    """Return each chunk's ``row``, ``anchor`` hash, content ``digest``, ``start``, ``size``, ``lead`` (anchor offset)
    and ``end``. Consecutive identical chunks, as in periodic text, are collapsed into one with a later ``end``.
    """
    data, offsets, (length, anchor_length, _) = texts.data, texts.bounds, window
    byte_hashes = splitmix64(np.arange(1, 257, dtype=np.uint64))
    symbol_hashes = (
        byte_hashes.take(data)
        if data.itemsize == 1
        else splitmix64(data + np.uint64(1))
    )
    hashes = _reduce_sliding_windows(symbol_hashes, anchor_length, _combine_hashes)
    hash_and_pos = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _reduce_sliding_windows(
        hash_and_pos,
        length - anchor_length + 1,
        lambda left, right, _: np.minimum(left, right),
    )
    boundaries = np.concatenate(
        [
            np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
            offsets,
            offsets - length + 1,
        ]
    )
    boundaries = np.unique(np.clip(boundaries, 0, len(minimizers)))
    row = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] + length <= offsets[row + 1]
    row = row[in_bounds]
    start = boundaries[:-1][in_bounds]
    end = boundaries[1:][in_bounds] + length - 1
    anchor_pos = (minimizers[start] & POSITION_MASK).astype(np.int64)
    chunks = map(memoryview(data).__getitem__, map(slice, start.tolist(), end.tolist()))
    digest = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(start))

    is_run_boundary = np.ones(len(row) + 1, bool)
    is_run_boundary[1:-1] = (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])
    is_first = is_run_boundary[:-1]
    is_last = is_run_boundary[1:]
    return {
        "row": row[is_first],
        "anchor": hashes[anchor_pos[is_first]].view(np.int64),
        "digest": digest[is_first].view(np.int64),
        "start": (start - offsets[row])[is_first],
        "size": (end - start)[is_first],
        "lead": (anchor_pos - start)[is_first],
        "end": (end - offsets[row])[is_last],
    }


def _iter_branch_points(
    group_ids: np.ndarray, contexts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """For each depth where two contexts in a group first differ, yield all rows sharing their prefix, and the depth."""
    width = contexts.shape[1]
    group_id_width = 4 // contexts.itemsize
    contexts = np.where(
        np.arange(width) < sizes[:, None], contexts, np.iinfo(contexts.dtype).max
    )
    keys = np.hstack(
        [
            group_ids.astype(">u4").view(contexts.dtype).reshape(-1, group_id_width),
            contexts,
        ]
    )
    order = np.argsort(
        keys.view(f"V{(group_id_width + width) * contexts.itemsize}").ravel()
    )
    keys = keys[order]
    mismatches = keys[1:] != keys[:-1]
    lcp = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1) - group_id_width, width
    )
    for depth in np.unique(lcp[(lcp >= 0) & (lcp < width)]).tolist():
        prefix_ids = np.concatenate([[0], np.cumsum(lcp < depth)])
        is_branching = np.zeros(prefix_ids[-1] + 1, bool)
        is_branching[prefix_ids[1:][lcp == depth]] = True
        yield order[is_branching[prefix_ids]], depth


def _split_into_phrases(
    chunks: Texts, anchors: np.ndarray, anchor_offsets: np.ndarray, length: int
) -> tuple[Texts, np.ndarray]:
    """Split chunks at exactly the positions where a match around their anchor can start or end.

    The resulting phrases become the symbols of the suffix array. This reduces each chunk from hundreds of bytes to a
    few symbols while keeping matches byte-exact.
    """
    group_ids, _ = factorize(anchors)
    anchor_pos = chunks.bounds[:-1] + anchor_offsets
    windows = sliding_window_view(np.pad(chunks.data, length), length)
    split_mask = np.zeros(len(chunks.data) + 1, bool)
    for rows, depth in _iter_branch_points(
        group_ids, windows[anchor_pos + length], chunks.bounds[1:] - anchor_pos
    ):
        split_mask[anchor_pos[rows] + depth] = True
    for rows, depth in _iter_branch_points(
        group_ids,
        windows[anchor_pos, ::-1][:, : anchor_offsets.max() + 1],
        anchor_offsets,
    ):
        split_mask[anchor_pos[rows] - depth] = True
    return chunks.cut(split_mask[:-1])


def find_repeated_spans(
    chunks: Texts,
    anchors: np.ndarray,
    anchor_offsets: np.ndarray,
    copies: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of chunks that share a window with another, and the start and end of each repeated span.

    A chunk with multiple ``copies`` is added to the suffix array twice. All windows in a chunk overlap, so its repeated
    windows form a single span.
    """
    phrases, offsets = _split_into_phrases(chunks, anchors, anchor_offsets, length)
    codes, uniques = factorize(
        Texts(
            phrases.data.view(np.uint8), phrases.bounds * phrases.data.itemsize
        ).to_arrow()
    )
    delimited = np.insert(codes, offsets[1:], NONE)
    is_duplicated = np.repeat(copies > 1, np.diff(offsets) + 1)
    symbols = np.concatenate([delimited, delimited[is_duplicated]])
    # A unique sentinel after each chunk prevents matches from crossing chunk boundaries.
    symbols = np.where(symbols == NONE, len(uniques) + np.arange(len(symbols)), symbols)
    repeat_lengths = longest_repeat_lengths(symbols)[np.flatnonzero(delimited != NONE)]
    starts = phrases.bounds[:-1]
    ends = phrases.bounds[np.arange(len(phrases)) + repeat_lengths]
    matches = np.flatnonzero(ends - starts >= length)
    rows, first_indices = np.unique(
        offsets_to_segment_ids(offsets)[matches], return_index=True
    )
    chunk_starts = chunks.bounds[rows]
    return (
        rows,
        starts[matches[first_indices]] - chunk_starts,
        np.maximum.reduceat(ends[matches], first_indices) - chunk_starts,
    )
