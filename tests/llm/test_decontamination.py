import random
import re

import pytest

from matchcast.llm.decontamination import MatchLimits, decontaminate, find_contamination
from matchcast.llm.suffix_automaton import SuffixAutomaton
from matchcast.llm.tasks import stored
from matchcast.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.work import measured

# A synthetic benchmark item.
QUESTION = "Which of the seven blue moons rises first over the quiet harbour town?"


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def matches_by_brute_force(text, items, ngram_size):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions |= set(range(start, start + size))
                item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


def test_automaton_tracks_longest_match():
    rng = random.Random(0)
    for _ in range(200):
        items = ["".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(4)]
        text, automaton = "".join(rng.choices("abcd", k=30)), SuffixAutomaton.of(
            map(str.encode, items)
        )
        expected_lengths = [
            max(n for n in range(end + 1) if text[end - n : end] in "|".join(items))
            for end in range(1, 31)
        ]
        assert [
            length for _, length in automaton.stream(text.encode())
        ] == expected_lengths
        assert [length for _, length in automaton.stream(text.encode(), 3)] == [
            min(n, 3) for n in expected_lengths
        ]
        assert len(automaton.link) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_matches_equal_brute_force_with_single_or_sharded_automaton(
    spark, automaton_bytes
):
    rng = random.Random(1)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "B", "c", "é", "É", "7"]) + rng.choice(" _,\n")
            for _ in range(n_words)
        )

    items = [(i, make_text(rng.randint(3, 14))) for i in range(5, 25)]
    items += [
        (None, "c c"),
        (1, None),
        (2, "?!"),
        (3, "X"),
        items[0],
        (5, make_text(9)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randrange(60)) for _ in range(150)),
        make_text(20_000),
        items[3][1],
        items[3][1],
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "n_hit", "item_ids", "longest_match"
    )
    rows = collect_sorted_by_id(
        find_contamination(
            docs_df,
            make_benchmark_df(spark, items),
            limits=MatchLimits(5, automaton_bytes=automaton_bytes),
        )
    )
    for row, text in zip(rows, texts, strict=True):
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
        ) == matches_by_brute_force(text, items, 5)
        assert (
            sum(
                len(split_words(text[span["start"] : span["end"]]))
                for span in row["hit_spans"]
            )
            == row["n_hit"]
        )


def test_sharded_benchmark_scans_documents_once_without_writing_or_shuffling_them(
    spark,
):
    items = [(i, prose(i, 300)) for i in range(400)]
    docs_df = stored(
        make_documents_df(
            spark,
            [f"{prose(-i - 500, 30)} {items[i % 400][1][-200:]}" for i in range(1_000)],
        )
    )
    with measured(spark) as metrics:
        rows = collect_sorted_by_id(
            find_contamination(
                docs_df,
                make_benchmark_df(spark, items),
                limits=MatchLimits(automaton_bytes=32 << 10),
            )
        )
    assert [row["item_ids"] for row in rows] == [[str(i % 400)] for i in range(1_000)]
    assert (
        sum(metrics.rows_read) == 1_000
        and sum(metrics.rows_written) == 0
        and sum(metrics.rows_shuffled) < 500
    )


def test_length_and_coverage_limits(spark):
    words = QUESTION.split()
    docs_df = make_documents_df(
        spark, [" ".join(words[1:size]) for size in (7, 8, 10, 11, 13)]
    )
    matches_df = find_contamination(docs_df, make_benchmark_df(spark, [(0, QUESTION)]))
    assert [row["longest_match"] for row in collect_sorted_by_id(matches_df)] == [
        0,
        0,
        0,
        10,
        12,
    ] and "Exchange" not in get_executed_plan(matches_df)
    half_coverage_df = find_contamination(
        docs_df,
        make_benchmark_df(spark, [(0, QUESTION)]),
        limits=MatchLimits(item_coverage=0.5),
    )
    assert [row["n_hit"] for row in collect_sorted_by_id(half_coverage_df)] == [
        0,
        7,
        9,
        10,
        12,
    ]


def test_removes_matched_passages_and_drops_heavily_contaminated_documents(spark):
    prefix = f"🙂 {prose(1, 30)}"
    suffix = prose(2, 30)
    words = QUESTION.split()
    nested = " ".join([prefix, *words[:6], QUESTION, *words[6:], suffix])
    texts = [
        f"{prefix} {QUESTION.upper()} {suffix}",
        f"See: {QUESTION}",
        nested,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "n_hit")
    clean_df = decontaminate(docs_df, make_benchmark_df(spark, [(0, QUESTION)]))
    assert clean_df.dtypes == docs_df.dtypes
    expected = [
        f"{prefix} […]? {suffix}",
        nested.replace(QUESTION, "[…]?"),
        *EDGE_CASE_TEXTS,
    ]
    assert [row["text"] for row in collect_sorted_by_id(clean_df)] == expected
    assert not any(
        matches_by_brute_force(text, [(0, QUESTION)], 10)[1] for text in expected
    )


def test_handles_empty_inputs(spark):
    assert (
        collect_sorted_by_id(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [(0, QUESTION)])
            )
        )
        == []
    )
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, [QUESTION, None]), make_benchmark_df(spark, [])
        )
    )
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows] == [
        (13, 0, []),
        (0, 0, []),
    ]
