import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.llm import repeats
from matchcast.llm.repeats import remove_repeated_substrings
from matchcast.llm.stretches import Window, split_into_chunks
from matchcast.llm.suffix_array import longest_repeat_lengths, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def removal_by_brute_force(texts, length):
    """Map each text to its maximal removed byte spans and its remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded, strict=True):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        kept_bytes = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        results[text] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes
    return results


def assert_matches_brute_force(rows, texts, length):
    expected = removal_by_brute_force(texts, length)
    assert Counter(row["text"] for row in rows) == Counter(texts)
    for row in rows:
        spans, kept_bytes = expected[row["text"]]
        assert (
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            row["kept_bytes"],
        ) == (spans, kept_bytes)
        assert (row["n_bytes"], row["n_removed"]) == (
            len((row["text"] or "").encode()),
            row["n_bytes"] - len(kept_bytes),
        )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 4).flatmap(
        lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=50)
    ),
    st.integers(1, 3),
)
def test_suffix_array_matches_naive_suffix_sort(symbols, n_repeats):
    symbols = symbols * n_repeats
    assert build_suffix_array(np.array(symbols, np.int64)) == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_longest_repeat_lengths_on_known_input():
    assert longest_repeat_lengths(np.array(list(b"mississippi"))).tolist() == [
        0,
        4,
        3,
        2,
        4,
        3,
        2,
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("length", [1, 2, 7, 40])
def test_chunks_cover_every_window_exactly_once(length):
    for texts in (
        [""],
        ["short"],
        ["a" * 40],
        [prose(1, 50), "", "ab" * 90, "x" * 39, prose(2, 30)],
    ):
        chunks = split_into_chunks(make_text_batch(texts), Window.of_bytes(length))
        chunk_spans = zip(chunks["row"], chunks["start"], chunks["end"], strict=True)
        covered = [
            (row, i)
            for row, start, end in chunk_spans
            for i in range(start, end - length + 1)
        ]
        assert covered == [
            (r, i)
            for r, text in enumerate(texts)
            for i in range(len(text.encode()) - length + 1)
        ]


def passage_words_by_brute_force(texts, size):
    words_by_text = {text: (text or "").encode().split() for text in texts}
    ngrams = {
        text: [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        for text, words in words_by_text.items()
    }
    ngram_counts = Counter(ngram for text in texts for ngram in ngrams[text])
    repeat_starts = (
        [i for i, ngram in enumerate(ngrams[text]) if ngram_counts[ngram] > 1]
        for text in texts
    )
    return [
        len({i + offset for i in starts for offset in range(size)})
        for starts in repeat_starts
    ]


@pytest.mark.parametrize(("length", "variants_per_anchor"), [(14, 4096), (23, 3)])
def test_removal_matches_brute_force_on_highly_repetitive_texts(
    spark, monkeypatch, length, variants_per_anchor
):
    monkeypatch.setattr(repeats, "VARIANTS_PER_ANCHOR", variants_per_anchor)
    rng = random.Random(length)
    source = "".join(rng.choices("abé", k=400))

    def make_fragment():
        start = rng.randrange(400)
        return rng.choice(
            [
                source[start : start + rng.randrange(60)],
                "ab" * rng.randrange(9),
                "c",
                "a" * 12,
            ]
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randrange(8))) for _ in range(120)
    ]
    texts += ["".join(rng.choices("ab", k=2000))]
    assert_matches_brute_force(
        collect_sorted_by_id(
            remove_repeated_substrings(make_documents_df(spark, texts), length)
        ),
        texts,
        length,
    )


def test_removal_with_default_length_handles_edge_cases(spark):
    at_threshold = "".join(f"{i:04d}" for i in range(100))
    below_threshold = "q" + "é" * 199
    duplicate_text = prose(5, 90)
    long_text = prose(6, 40_000)
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        duplicate_text,
        duplicate_text,
        prose(7, 90),
        "z" * 400,
        "y" * 401,
    ]
    texts += [
        long_text,
        f"{prose(8, 70)}{long_text[-900:]}",
        at_threshold[:250],
        at_threshold[250:],
        *EDGE_CASE_TEXTS,
    ]
    ids = [None, None, 1, 2, 3, 3, 3, *range(4, len(texts) - 3)]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "n_bytes", "removed_spans"
    )
    rows = collect_sorted_by_id(remove_repeated_substrings(docs))
    assert_matches_brute_force(rows, texts, 400)
    assert [row["n_removed"] for row in rows[:4]] == [400, 400, 0, 0] and rows[0][
        "key"
    ] == "old"


def test_short_word_and_rewrapped_passages_are_counted_but_not_removed(spark):
    short_words_text = " ".join(map(str, range(50)))
    wrapped_words = prose(1, 70).split()
    shared_passage = prose(2, 30)
    texts = [
        f"a {short_words_text} b",
        f"c {short_words_text}",
        f"d {short_words_text[2:]}",
        " ".join(wrapped_words),
        "\n".join(wrapped_words),
        "ab " * 60,
    ]
    # Enough texts share a shorter passage to make its anchors hot keys; two of them also share a longer one.
    texts += [
        f"{prose(100 + i, 25)} {shared_passage} {prose(500 + i % 299, 25)}"
        for i in range(300)
    ] + EDGE_CASE_TEXTS
    rows = collect_sorted_by_id(
        remove_repeated_substrings(make_documents_df(spark, texts), passage_words=50)
    )
    assert [row["n_passage_words"] for row in rows] == passage_words_by_brute_force(
        texts, 50
    )
    assert [(row["n_passage_words"], row["n_removed"]) for row in rows[:4]] == [
        (50, 0),
        (50, 0),
        (0, 0),
        (70, 0),
    ]
    assert_matches_brute_force(rows, texts, 400)


def test_only_suffix_array_matches_are_removed(spark, monkeypatch):
    original_fn = repeats._by_suffix_array
    monkeypatch.setattr(
        repeats, "_by_suffix_array", lambda *args: original_fn(*args).limit(0)
    )
    assert [
        row["n_removed"]
        for row in collect_sorted_by_id(
            remove_repeated_substrings(make_documents_df(spark, [prose(1, 200)] * 2))
        )
    ] == [0, 0]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_by_id(
            remove_repeated_substrings(make_documents_df(spark, []), passage_words=50)
        )
        == []
    )
