"""Detect and redact benchmark contamination by streaming documents through a suffix automaton of the benchmark items.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A match qualifies when it reaches
either the length threshold (``window`` words) or the coverage threshold (``item_coverage`` of an item's words).

Tasks build the automaton as shards of flat arrays and write them to the shared folder, where workers memory-map them.
The benchmark is never collected or broadcast, regardless of size, and documents are scanned once without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.expressions import SPANS_TYPE, replace_spans, sanitize_text
from matchcast.llm.shards import ShardFolder, write_shards
from matchcast.llm.suffix_automaton import ROOT, SuffixAutomaton
from matchcast.llm.tasks import (
    WorkerSingleton,
    limit_batch_bytes,
    release_memory,
    iter_row_slices,
    with_arrow_columns,
)
from matchcast.llm.texts import (
    TERM_DELIMITER_MASK,
    Texts,
    Words,
    sizes_to_offsets,
    to_list_array,
    splitmix64,
)
from matchcast.runtime import make_unique_path
from matchcast.sources.files import list_names

# The ellipsis is tokenised as a word, so the words on either side of a redaction cannot form a new match.
REDACTION_MARKER = "[…]"
MATCH_SCHEMA = f"n_words long, n_hit long, longest_match long, item_ids array<string>, hit_spans {SPANS_TYPE}"


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds and the amount of benchmark text per automaton shard.

    A shard uses about 100x its text size in memory during construction, and about 10x once flattened. Workers share
    the shards if the folder is on a mounted filesystem; otherwise each worker holds its own copy.
    """

    window: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 2 << 20

    def shortest_match(self, n_item_words: int) -> int:
        return max(1, min(self.window, math.ceil(self.item_coverage * n_item_words)))


class _Tokens(NamedTuple):
    """Word hashes and bigram hashes for a batch, with a mask of the bigrams that do not cross a text boundary."""

    words: np.ndarray
    pairs: np.ndarray
    in_one_text: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Tokens":
        hashes = words.hashes()
        return cls(
            hashes,
            splitmix64(hashes[:-1]) + hashes[1:],
            words.rows[1:] == words.rows[:-1],
        )


def _hash_to_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map hashes to slot indices in a table whose size is a power of two."""
    return hashes.view(np.int64) & len(table) - 1


class ItemMatcher(NamedTuple):
    """A suffix automaton over benchmark items, with each item's shortest qualifying matches (*windows*) indexed by state.

    A state's windows are ``first_window[state]:first_window[state + 1]``, and ``nearest`` is the first state on its
    suffix-link chain that has any. Each window has a length in ``sizes`` and a similar range of ``items``, which index
    into ``item_ids``. Two hash tables prefilter the input; collisions affect performance but not correctness.
    """

    automaton: SuffixAutomaton
    item_ids: pa.Array
    nearest: np.ndarray
    first_window: np.ndarray
    sizes: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    has_pair: np.ndarray
    shortest_ending_in: np.ndarray

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: pa.Array, limits: MatchLimits
    ) -> "ItemMatcher":
        words = Texts.of(texts).lowered().words(TERM_DELIMITER_MASK)
        tokens = _Tokens.of(words)
        sequences = np.split(tokens.words, words.bounds[1:-1])
        automaton = SuffixAutomaton.of(sequence.tolist() for sequence in sequences)
        has_pair = np.zeros(4 << len(tokens.pairs).bit_length(), np.uint8)
        has_pair[_hash_to_slots(tokens.pairs[tokens.in_one_text], has_pair)] = 1
        min_lengths = np.full(
            8 << len(words.distinct).bit_length(), np.iinfo(np.int32).max, np.int32
        )

        items_by_window = defaultdict(set)
        for item, sequence in enumerate(sequences):
            size = limits.shortest_match(len(sequence))
            np.minimum.at(
                min_lengths, _hash_to_slots(sequence[size - 1 :], min_lengths), size
            )
            for state, match_len in automaton.stream(sequence.tolist(), size):
                if match_len == size:
                    items_by_window[state, size].add(item)
        windows = sorted(items_by_window)
        states, sizes = np.array(windows, np.int32).reshape(-1, 2).T
        first_window = np.searchsorted(states, np.arange(len(automaton.link) + 1))
        nearest = (
            np.arange(len(automaton.link)) * (np.diff(first_window) > 0)
        ).tolist()
        links = automaton.link.data
        for state in np.argsort(automaton.length)[1:].tolist():
            nearest[state] = nearest[state] or nearest[links[state]]
        items = [item for window in windows for item in items_by_window[window]]
        first_item = sizes_to_offsets(
            [len(items_by_window[window]) for window in windows]
        )
        index_arrays = (
            np.array(values, np.int32)
            for values in (nearest, first_window, sizes, first_item, items)
        )
        return cls(automaton, item_ids, *index_arrays, has_pair, min_lengths)

    def save(self, file: pa.NativeFile) -> None:
        """Write the matcher as a single-row Arrow IPC file with one list column per array."""
        arrays = [self.item_ids, *self.automaton, *self[2:]]
        batch = pa.record_batch(
            {
                str(n): to_list_array(np.array([0, len(array)]), array)
                for n, array in enumerate(arrays)
            }
        )
        with pa.ipc.new_file(file, batch.schema) as writer:
            writer.write(batch)

    @classmethod
    def load(cls, file: pa.NativeFile) -> "ItemMatcher":
        item_ids, *arrays = (
            column.flatten() for column in pa.ipc.open_file(file).get_batch(0).columns
        )
        arrays, n_automaton_fields = [array.to_numpy() for array in arrays], len(
            SuffixAutomaton._fields
        )
        return cls(
            SuffixAutomaton(*arrays[:n_automaton_fields]),
            item_ids,
            *arrays[n_automaton_fields:],
        )

    def _runs(self, tokens: _Tokens) -> Iterator[tuple[int, int]]:
        """Return the word ranges that may contain a match. No match can span a bigram that appears in no item, so the
        input is split at those bigrams and only runs long enough to contain a match need to be streamed.
        """
        continues_run = (
            self.has_pair[_hash_to_slots(tokens.pairs, self.has_pair)].view(bool)
            & tokens.in_one_text
        )
        run_offsets = np.flatnonzero(np.concatenate([[True], ~continues_run, [True]]))
        run_offsets[-1] = len(tokens.words)
        run_ids = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
        min_lengths = self.shortest_ending_in[
            _hash_to_slots(tokens.words, self.shortest_ending_in)
        ]
        candidate_runs = np.unique(
            run_ids[np.arange(len(run_ids)) - run_offsets[run_ids] + 1 >= min_lengths]
        )
        return zip(
            run_offsets[candidate_runs].tolist(),
            run_offsets[candidate_runs + 1].tolist(),
            strict=True,
        )

    def matches(self, tokens: _Tokens) -> Iterator[tuple[int, int, int, int]]:
        """Yield (first word, last word, longest match length ending there, window index) per window occurrence."""
        arrays = self.automaton.link, self.nearest, self.first_window, self.sizes
        link, nearest, first_window, sizes = map(memoryview, arrays)
        for start, stop in self._runs(tokens):
            for last, (state, match_len) in enumerate(
                self.automaton.stream(tokens.words[start:stop].tolist()), start
            ):
                while (state := nearest[state]) != ROOT:
                    for window in range(first_window[state], first_window[state + 1]):
                        if sizes[window] <= match_len:
                            yield last + 1 - sizes[window], last, match_len, window
                    state = link[state]

    def ids_of(self, windows: set[int]) -> list[str]:
        items = np.concatenate(
            [self.items[self.first_item[n] : self.first_item[n + 1]] for n in windows]
        )
        return self.item_ids.take(np.unique(items)).drop_null().to_pylist()


def _build_matchers(
    benchmark_df: DataFrame, limits: MatchLimits
) -> WorkerSingleton[list[ItemMatcher]]:
    """Build one shard per roughly ``automaton_bytes`` of distinct items. Items are never split across shards."""
    spark = benchmark_df.sparkSession
    path = make_unique_path(benchmark_df.sparkSession, "automaton")
    limit_batch_bytes(spark, n_slices=3)
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).filter("text != ''")
    (n_bytes,) = items_df.agg(F.sum(F.octet_length("text"))).first()

    def build_shards(
        folder: ShardFolder, task_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_row_slices(batch["text"], limits.automaton_bytes)
        )
        for shard_index, chunk in enumerate(chunks):
            with folder.create(name := f"{task_id}-{shard_index}.arrow") as file:
                ItemMatcher.of(chunk["item_id"], chunk["text"], limits).save(file)
            release_memory()
            yield {"name": name}

    partitioned_df = items_df.repartition(
        (n_bytes or 0) // (4 * limits.automaton_bytes) + 1, "item_id", "text"
    ).distinct()
    write_shards(partitioned_df, path, build_shards, "name string").count()
    folder = ShardFolder.at(spark, path)
    names = [name for name in list_names(spark, path) if name.endswith(".arrow")]
    return WorkerSingleton(
        spark, lambda: [ItemMatcher.load(folder.open(name)) for name in names]
    )


def _compute_hit_spans(
    texts: Texts, words: Words, hit_mask: np.ndarray
) -> pa.Array | list:
    """Return each text's maximal runs of matched words as code point spans."""
    if not hit_mask.any():
        return [[]] * len(texts)
    char_offsets = texts.characters_before()
    continues_run = np.concatenate(
        [
            [False],
            hit_mask[1:] & hit_mask[:-1] & (words.rows[1:] == words.rows[:-1]),
            [False],
        ]
    )
    first_words = np.flatnonzero(hit_mask & ~continues_run[:-1])
    last_words = np.flatnonzero(hit_mask & ~continues_run[1:])
    span_bounds = (
        char_offsets[np.array([words.starts[first_words], words.ends[last_words]])]
        - char_offsets[texts.bounds[words.rows[first_words]]]
    )
    return to_list_array(
        np.searchsorted(first_words, words.bounds),
        pa.StructArray.from_arrays(list(span_bounds), ["start", "end"]),
    )


def _compute_match_columns(column: pa.Array, matchers: list[ItemMatcher]) -> list:
    """Compute the ``MATCH_SCHEMA`` columns, tokenising the texts once for all shards."""
    texts = Texts.of(column)
    words = texts.lowered().words(TERM_DELIMITER_MASK)
    tokens = _Tokens.of(words)
    rows = words.rows.data
    hit_mask = np.zeros(len(words.rows), bool)
    longest_match = [0] * len(texts)
    item_ids = [set() for _ in range(len(texts))]
    for matcher in matchers:
        windows_by_row = defaultdict(set)
        for first, last, match_len, window in matcher.matches(tokens):
            hit_mask[first : last + 1] = True
            longest_match[rows[last]] = max(longest_match[rows[last]], match_len)
            windows_by_row[rows[last]].add(window)
        for row, windows in windows_by_row.items():
            item_ids[row].update(matcher.ids_of(windows))
    n_hit = np.bincount(words.rows[hit_mask], minlength=len(texts))
    return [
        np.diff(words.bounds),
        n_hit,
        longest_match,
        list(map(sorted, item_ids)),
        _compute_hit_spans(texts, words, hit_mask),
    ]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    limits: MatchLimits = MatchLimits(),
) -> DataFrame:
    """Match each full text against ``benchmark_df`` (``item_id``, ``text``), and add or replace these columns:

    ``n_words``; ``n_hit``, the number of matched words; ``longest_match``, in words, or 0 if none; ``item_ids``, the
    distinct matched ids as sorted strings; and ``hit_spans``, the maximal runs of matched words as code point spans.

    Null and empty texts on either side match nothing, and an empty benchmark produces no matches. Items with a null id
    produce hits but are omitted from ``item_ids``. Duplicate items count once; duplicate documents are preserved.
    Words are compared by their 64-bit hashes.
    """
    matchers = _build_matchers(benchmark_df, limits)
    return with_arrow_columns(
        docs_df,
        MATCH_SCHEMA,
        lambda column: _compute_match_columns(column, matchers.get()),
        sanitize_text(text_col),
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    limits: MatchLimits = MatchLimits(),
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Replace each matched span with ``REDACTION_MARKER``, preserving the documents' columns.

    A document is dropped if the fraction of its words that match exceeds ``max_hit_share``. Texts without a match,
    including nulls, are unchanged.
    """
    nested_df = docs_df.select(
        F.struct("*").alias("row"), sanitize_text(text_col).alias("text")
    )
    retained_df = find_contamination(nested_df, benchmark_df, limits=limits).filter(
        F.col("n_hit") <= max_hit_share * F.col("n_words")
    )
    redacted_text = replace_spans(F.col("text"), F.col("hit_spans"), REDACTION_MARKER)
    text = F.when(F.col("n_hit") > 0, redacted_text).otherwise(F.col("row")[text_col])
    return retained_df.select(
        F.col("row").withField(f"`{text_col}`", text).alias("row")
    ).select("row.*")
