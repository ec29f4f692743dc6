import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.llm import queries
from matchcast.llm.lexicon import (
    MAX_COUNT_PER_DOCUMENT,
    MAX_STEM_LETTERS,
    count_tokens_by_class,
)
from matchcast.llm.segments import ExtremeValues, find_maximal_segments
from matchcast.llm.texts import sizes_to_offsets, offsets_to_segment_ids
from matchcast.llm.toxicity import fit_toxicity, score_toxicity
from matchcast.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

# Synthetic insults: one whole word, and one stem with many suffixes. The last suffix is held out of training.
INSULTS = ["grump", *(f"zörk{suffix}" for suffix in SYLLABLES)]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split_words(text):
    return [word.encode().lower().decode() for word in WORD.findall(text or "")]


def segments_by_brute_force(scores, offset=0):
    """Find all maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    candidates = [
        (-sum(scores[i:j]), j - i, i, j)
        for j in range(len(scores) + 1)
        for i in range(j)
    ]
    neg_score, _, i, j = min(candidates, default=(0, 0, 0, 0))
    if neg_score >= 0:
        return []
    left = segments_by_brute_force(scores[:i], offset)
    right = segments_by_brute_force(scores[j:], offset + j)
    return [*left, (offset + i, offset + j, -neg_score), *right]


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for insult in (INSULTS[0], *rng.sample(INSULTS[1:-1], 2)):
        words.insert(rng.randrange(n_words), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels. A fifth of the distinct texts are toxic; a third of all rows duplicate one toxic text."""
    toxic_flags = [int(i % 5 == 1) for i in range(300)]
    texts = [
        (insulting if is_toxic else prose)(i, 40 + i % 70)
        for i, is_toxic in enumerate(toxic_flags)
    ]
    labels_df = create_small_df(
        spark,
        [*enumerate([*toxic_flags, *[1] * 150]), (None, 1), (0, None)],
        "doc_id long, toxic int",
    )
    return make_documents_df(spark, [*texts, *[texts[1]] * 150]), labels_df


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-4, 4), max_size=25), max_size=4))
def test_linear_scan_finds_all_maximal_segments(sequences):
    offsets = sizes_to_offsets([len(scores) for scores in sequences])
    actual = find_maximal_segments(
        np.array([score for scores in sequences for score in scores], np.int64), offsets
    )
    expected = [
        segments_by_brute_force(scores, offset)
        for scores, offset in zip(sequences, offsets, strict=False)
    ]
    assert list(zip(*actual[:3], strict=True)) == [
        segment for segments in expected for segment in segments
    ]
    assert np.diff(actual.bounds).tolist() == list(map(len, expected))


def test_e_values_predict_false_positive_rate_on_random_sequences():
    def simulate_segments(n_sequences, length):
        rng = np.random.default_rng(length)
        scores = np.where(
            rng.random(n_sequences * length) < 0.002,
            rng.exponential(300, n_sequences * length),
            -10,
        ).astype(int)
        segments = find_maximal_segments(scores, np.arange(n_sequences + 1) * length)
        max_scores = np.zeros(n_sequences)
        np.maximum.at(
            max_scores, offsets_to_segment_ids(segments.bounds), segments.scores
        )
        return segments, max_scores

    segments, _ = simulate_segments(10_000, 300)
    distribution = ExtremeValues.fit(
        3_000_000, len(segments.scores), segments.scores.sum()
    )
    for length in (100, 2_000):
        e_values = np.exp(
            distribution.log_expected(simulate_segments(3_000, length)[1], length)
        )
        assert (e_values <= 0.1).mean() == pytest.approx(1 - math.exp(-0.1), rel=0.25)


def test_surprise_increases_with_segment_count_and_decreases_with_sequence_length():
    scores = np.array([5.0, 5, 5, 5, 0.1, 5])
    offsets = np.array([0, 0, 1, 3, 4, 6])
    empty, single, double, long, with_weak = ExtremeValues(0.01, 1).surprise(
        scores, offsets, np.array([0, 100, 100, 10_000, 100])
    )
    assert 0 == empty < long < single == with_weak < double and single == pytest.approx(
        math.log1p(math.exp(5))
    )


def test_token_counts_match_brute_force_stem_counts(spark):
    rows = [
        (text or "", i % 2, i // 2 % 2)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "abcdefghijkl Abcdefghij " * 9] * 4)
    ]
    expected = Counter()
    for text, fold, label in rows:
        stems = [
            {*(word[:n] for n in range(MAX_STEM_LETTERS + 1)), f"{word} "}
            for word in split_words(text)
        ]
        for token, n in Counter(
            token for word_stems in stems for token in word_stems
        ).items():
            expected[token, fold, label] += min(n, MAX_COUNT_PER_DOCUMENT)
    actual = count_tokens_by_class(
        create_small_df(spark, rows, "text string, fold int, label int"), 2, 10_000
    )
    tokens = actual.tokens.to_pylist()
    assert {
        (tokens[t], fold, label): n
        for (t, fold, label), n in np.ndenumerate(actual.counts)
        if n
    } == expected


def test_lexicon_learns_toxic_word_and_stem_without_bias_from_duplicates(model):
    assert {
        token for token, log_odds in model.lexicon.log_odds.items() if log_odds > 4
    } == {"grump ", "zörk"}


def test_locates_all_passages_in_long_text_with_unseen_suffix(spark, model):
    first = f"GRUMP 🙂 {INSULTS[-1]}, grump grump"
    second = f"{INSULTS[2]} lo {INSULTS[-1]} grump {INSULTS[3]}"
    text = f"é {'ka ' * 100_000}{first}. {'ñe ' * 100_000}{second}"
    _, row = collect_sorted_by_id(
        score_toxicity(make_documents_df(spark, ["ß" * 9, text]).coalesce(1), model)
    )
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        first,
        second,
    ]
    word_scores = (
        model.lexicon.scores(pa.array(split_words(first))) - model.settings.word_cost
    )
    assert (
        row["passages"][0]["log_odds"] == pytest.approx(word_scores.sum(), abs=1e-3)
        and row["score"] > 0.9
    )


def test_scores_unseen_and_edge_case_rows_without_shuffle(spark, model):
    clean_texts = [*EDGE_CASE_TEXTS, *(prose(i, 80) for i in range(1000, 1040))]
    toxic_texts = [insulting(i, 80) for i in range(2000, 2020)]
    docs_df = make_documents_df(
        spark,
        [*clean_texts, *toxic_texts, toxic_texts[-1]],
        [None, *range(1, len(clean_texts) + 20), len(clean_texts) + 19],
    )
    scored_df = score_toxicity(
        with_conflicting_columns(docs_df, "score", "passages"), model
    )
    rows = collect_sorted_by_id(scored_df)
    assert [row["score"] >= 0.5 for row in rows] == [False] * len(clean_texts) + [
        True
    ] * 21
    assert (
        rows[0]["score"] == rows[1]["score"] == min(row["score"] for row in rows) > 0
        and rows[0]["passages"] == []
    )
    assert (
        rows[-1] == rows[-2]
        and rows[0]["label"] == "old"
        and "Exchange" not in get_executed_plan(scored_df)
    )
    assert collect_sorted_by_id(score_toxicity(docs_df.limit(0), model)) == []


@pytest.mark.parametrize(
    ("kept", "flagged"), [("false", False), ("toxic = 0", False), ("toxic = 1", True)]
)
def test_score_is_constant_when_training_lacks_a_class(labelled, kept, flagged):
    docs_df, labels_df = labelled
    (score,) = {
        row["score"]
        for row in collect_sorted_by_id(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels_df.filter(kept)))
        )
    }
    assert (score >= 0.5) == flagged


def test_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, labelled, tmp_path
):
    docs_df, labels_df = labelled
    flipped_df = labels_df.withColumn(
        "toxic", (labels_df.toxic + queries.held_out(5, 0).cast("int")) % 2
    )
    for name, case_docs_df, case_labels_df in (
        ("given", docs_df, labels_df),
        ("flipped", docs_df.repartition(5), flipped_df),
    ):
        case_docs_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        case_labels_df.write.parquet(str(tmp_path / name / "labels.parquet"))
    baseline_rows, flipped_rows = (
        collect_sorted_by_id(queries.toxicity_scores(spark, str(tmp_path / name)))
        for name in ("given", "flipped")
    )
    assert [row["score"] for row in baseline_rows] == pytest.approx(
        [row["score"] for row in flipped_rows], rel=1e-9
    )
