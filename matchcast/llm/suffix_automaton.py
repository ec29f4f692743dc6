"""Generalised suffix automaton that accepts every substring (contiguous token span) of a set of sequences."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from matchcast.llm.texts import sizes_to_offsets, offsets_to_segment_ids

ROOT = 0


class _AutomatonBuilder:
    """Build the automaton online, one token at a time, storing each state's transitions in a dict."""

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._new_state(self.length[state] + 1, ROOT, {})
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state


class SuffixAutomaton(NamedTuple):
    """Suffix automaton stored as flat arrays that can be memory-mapped. Tokens are unsigned 64-bit integers.

    A state represents substrings with the same end positions: the suffixes of its longest substring, with lengths from
    ``length[link[state]] + 1`` to ``length[state]``. There are at most two states per token. A state's transitions are
    the slice ``first_move[state]:first_move[state + 1]`` of ``tokens`` (ascending within the slice) and ``targets``.
    """

    link: np.ndarray
    length: np.ndarray
    first_move: np.ndarray
    tokens: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[Iterable[int]]) -> "SuffixAutomaton":
        builder = _AutomatonBuilder(sequences)
        offsets = sizes_to_offsets(np.fromiter(map(len, builder.moves), np.int64))
        tokens = np.fromiter(chain.from_iterable(builder.moves), np.uint64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, builder.moves)), np.int32
        )
        order = np.lexsort((tokens, offsets_to_segment_ids(offsets)))
        state_arrays = (
            np.array(values, np.int32)
            for values in (builder.link, builder.length, offsets)
        )
        return cls(*state_arrays, tokens[order], targets[order])

    def stream(
        self, sequence: Iterable[int], max_length: float = float("inf")
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token, capped at ``max_length``."""
        link, length, offsets, tokens, targets = map(memoryview, self)
        state = match_length = ROOT
        for token in sequence:
            while True:
                stop = offsets[state + 1]
                transition = bisect_left(tokens, token, offsets[state], stop)
                if transition < stop and tokens[transition] == token:
                    state = targets[transition]
                    match_length = min(match_length + 1, max_length)
                    if length[link[state]] >= match_length:
                        state = link[state]
                    break
                if state == ROOT:
                    break
                state = link[state]
                match_length = length[state]
            yield state, match_length
