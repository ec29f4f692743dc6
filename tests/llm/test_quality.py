import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from matchcast.llm.boosted_trees import (
    FALLING,
    FREE,
    RISING,
    BoostingParams,
    fit_boosted_trees,
)
from matchcast.llm.factorisation_machine import (
    AdaGradParams,
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from matchcast.llm.labelled import sample_labelled_docs
from matchcast.llm.quality_classifier import (
    WORD_FEATURE_OFFSET,
    WORD_BUCKETS,
    fit_quality_classifier,
    score_quality,
)
from matchcast.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from matchcast.llm.text_statistics import build_feature_matrix, compute_text_counts
from matchcast.runtime import create_small_df
from tests.llm.corpus import (
    make_edge_case_texts,
    make_text_batch,
    collect_sorted_by_id,
    make_documents_df,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)


def counts_by_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_labelled_corpus(spark)


def test_text_counts_match_brute_force_on_random_batches():
    rng = random.Random(0)
    for _ in range(300):
        sizes = [rng.randrange(60) // 3 ** rng.randrange(4) for _ in range(3)]
        texts = ["".join(rng.choices("aab#é   \n\n\r", k=size)) for size in sizes]
        counts = compute_text_counts(
            make_text_batch(texts), make_text_batch(texts).words()
        )
        actual = np.column_stack([counts[name] for name in REPORTED_COUNTS]).tolist()
        assert actual == list(map(counts_by_brute_force, texts))


def test_boosted_trees_learn_interactions_and_enforce_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    labels = (
        (features[:, 0] > 0.3)
        & (features[:, 1] < 0.8)
        & (np.abs(features[:, 2] - 0.5) > 0.1)
    ).astype(float)
    forest = fit_boosted_trees(
        features[:3000], labels[:3000], [RISING, FALLING, FREE], BoostingParams()
    )
    assert np.mean((forest.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.97

    non_monotonic_labels = (
        np.sin(12 * features[:, 0]) + np.sin(12 * features[:, 1]) + features[:, 2] > 0.5
    ).astype(float)
    forest = fit_boosted_trees(
        features, non_monotonic_labels, [RISING, FALLING, FREE], BoostingParams(depth=5)
    )
    for step in ([0.07, 0, 0], [0, -0.07, 0]):
        assert (
            forest.log_odds(features + step) >= forest.log_odds(features) - 1e-12
        ).all()


def test_quality_rules_handle_held_out_and_edge_case_documents(spark, corpus):
    docs, labels, ground_truth = corpus
    forest = fit_quality_rules(
        with_conflicting_columns(docs), labels.filter("doc_id < 160")
    )
    held_out_rows = collect_sorted_by_id(apply_quality_rules(docs, forest))[160:]
    assert (
        np.mean([row["kept"] == ground_truth[row["doc_id"]] for row in held_out_rows])
        > 0.95
    )

    half_repeated = " ".join(["a b c d e"] * 5 + [f"w{i}" for i in range(25)])
    texts = [
        *make_edge_case_texts(),
        prose(3, 49),
        prose(3, 50),
        half_repeated,
        f"{half_repeated} a b c",
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(
            with_conflicting_columns(
                make_documents_df(spark, texts), "kept", "n_words"
            ),
            forest,
        )
    )
    assert [[row[name] for name in REPORTED_COUNTS] for row in rows] == [
        counts_by_brute_force(t or "") for t in texts
    ]
    assert [row["base_failed"] for row in rows[:2] + rows[-4:]] == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_sum_of_squares_identity_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(4, 20)))
    columns = rng.permutation(20)[:9]
    values = rng.normal(size=9)
    pairs = combinations(zip(model.factors.T[columns], values, strict=True), 2)
    expected = (
        0.3
        + model.weights[columns] @ values
        + sum(u @ v * x * y for (u, x), (v, y) in pairs)
    )
    assert model.terms(SparseRows(np.array([0, 0, 9, 9]), columns, values))[
        0
    ] == pytest.approx([0.3, expected, 0.3])


def test_factorisation_machine_learns_xor():
    bits = np.random.default_rng(0).integers(0, 2, (600, 2))
    features = SparseRows(np.arange(0, 1201, 2), (bits + [0, 2]).ravel(), np.ones(1200))
    labels = (bits[:, 0] ^ bits[:, 1]).astype(float)
    assert (
        (
            fit_factorisation_machine(features, labels, 4, AdaGradParams()).chance(
                features
            )
            > 0.5
        )
        == labels
    ).all()


def test_classifier_scores_held_out_and_edge_case_documents(spark, corpus):
    docs, labels, ground_truth = corpus
    classifier = fit_quality_classifier(
        with_conflicting_columns(docs, "metadata"), labels.filter("doc_id < 160")
    )
    scored_rows = collect_sorted_by_id(score_quality(docs, classifier))
    assert (
        np.mean(
            [
                (row["score"] >= 0.7) == ground_truth[row["doc_id"]]
                for row in scored_rows[160:]
            ]
        )
        > 0.95
    )

    texts = [*make_edge_case_texts(), scored_rows[5]["text"]]
    edge_case_df = with_conflicting_columns(make_documents_df(spark, texts), "score")
    scores = [
        row["score"]
        for row in collect_sorted_by_id(score_quality(edge_case_df, classifier))
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] == scored_rows[5]["score"]


def test_flattened_forest_matches_recursive_tree_traversal():
    features = np.random.default_rng(0).normal(size=(300, 3)).round(1)
    forest = fit_boosted_trees(
        features,
        (features[:, 0] * features[:, 1] > features[:, 2]).astype(float),
        [FREE, FREE, FALLING],
        BoostingParams(),
    )

    def traverse(node, row):
        if forest.left[node] == node:
            return forest.value[node]
        return traverse(
            forest.left[node] + int(row[forest.feature[node]] > forest.threshold[node]),
            row,
        )

    expected = [
        forest.bias + sum(traverse(root, row) for root in forest.roots)
        for row in features
    ]
    assert len(set(expected)) > 20 and forest.log_odds(features) == pytest.approx(
        expected
    )


def test_scores_match_explicit_sum_over_feature_pairs(spark, corpus):
    docs, labels, _ = corpus
    model = fit_quality_classifier(docs, labels)
    for row in collect_sorted_by_id(score_quality(docs, model))[:8]:
        words, batch = row["text"].encode().split(), make_text_batch([row["text"]])
        scaled_stats = (
            build_feature_matrix(compute_text_counts(batch, batch.words()))[0]
            - model.centre
        ) / model.scale
        bucket_counts = Counter(
            WORD_FEATURE_OFFSET + xxhash.xxh3_64_intdigest(word) % WORD_BUCKETS
            for word in words
        )
        x = dict(enumerate(scaled_stats.clip(-6, 6))) | {
            i: (n / len(words)) ** 0.5 for i, n in bucket_counts.items()
        }
        factors = model.machine.factors.T
        interaction_term = sum(
            factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(x, 2)
        )
        log_odds = (
            model.machine.bias
            + sum(model.machine.weights[i] * x[i] for i in x)
            + interaction_term
        )
        assert row["score"] == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_classifier_learns_from_metadata_alone(spark):
    docs = make_documents_df(spark, [prose(1, 30)] * 90).withColumn(
        "site", F.expr("IF(doc_id % 2 = 0, 'good', NULL)")
    )
    labels = docs.filter("doc_id < 80").selectExpr(
        "doc_id", "int(site IS NOT NULL) AS quality"
    )
    rows = collect_sorted_by_id(
        score_quality(docs, fit_quality_classifier(docs, labels, metadata=["site"]))
    )
    assert [row["score"] > 0.5 for row in rows[80:]] == [True, False] * 5


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = make_documents_df(
        spark, ["b", "a", None, "c", "d", "e", "f"], ids=[1, 1, 2, 3, 4, None, 6]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
        (5, 1),
        (6, 7),
    ]
    labels = create_small_df(spark, label_rows, "doc_id long, quality int")
    sample = collect_sorted_by_id(
        sample_labelled_docs(docs, labels, 10, "doc_id", "text", "quality"), "id"
    )
    assert [tuple(row.values()) for row in sample] == [(1, 1, "a"), (2, 0, "")]
    assert (
        sample_labelled_docs(docs, labels, 1, "doc_id", "text", "quality").count() == 1
    )


def test_models_pass_documents_without_training_labels_and_handle_empty_input(
    spark, corpus
):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [prose(1, 80)])
    forest = fit_quality_rules(empty_df, corpus[1])
    classifier = fit_quality_classifier(single_doc_df, corpus[1].limit(0))
    assert collect_sorted_by_id(apply_quality_rules(single_doc_df, forest))[0]["kept"]
    assert collect_sorted_by_id(score_quality(single_doc_df, classifier))[0][
        "score"
    ] == pytest.approx(0.9)
    assert (
        collect_sorted_by_id(apply_quality_rules(empty_df, forest))
        == collect_sorted_by_id(score_quality(empty_df, classifier))
        == []
    )
