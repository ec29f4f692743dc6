import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.llm import lexical_search
from matchcast.llm.k2_treap import K2Treap
from matchcast.llm.lexical_search import build_index, search
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_texts,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def ranking_by_brute_force(docs, queries, k):
    """Return the top k matches per query by scoring every document. Both inputs are (id, text) pairs."""
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_freqs)
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freq = Counter(t for _, tf in doc_term_freqs for t in tf)
    terms_by_query, rows = defaultdict(set), []
    for item_id, text in queries:
        terms_by_query[item_id].update(terms(text))

    def score(tf, query_terms):
        length_norm = 10 + 90 * tf.total() * n_docs // total_terms
        idf = {
            t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in query_terms
        }
        return sum(
            w * (10**9 * tf[t] // (1000 * tf[t] + 8 * length_norm))
            for t, w in idf.items()
        )

    for item_id, query_terms in terms_by_query.items():
        top_k = sorted(
            (-score(tf, query_terms), doc_id is None, doc_id)
            for doc_id, tf in doc_term_freqs
        )[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return Counter(rows)


def items(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).toDF("item_id", "text")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 90),
    st.integers(1, 400),
    st.sampled_from([2, 5, 10**6]),
    st.integers(1, 12),
)
def test_best_first_search_matches_exhaustive_scoring(
    seed, n_rows, n_columns, weight_limit, k
):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, weight_limit, (n_rows, n_columns))
    matrix *= rng.random(matrix.shape) < rng.random((n_rows, 1)) ** 3
    matrix[-1, -1] += 1
    treap = K2Treap.from_bytes(
        K2Treap.build(*np.nonzero(matrix), matrix[matrix > 0]).to_bytes()
    )
    assert treap.level_sizes.sum() == np.count_nonzero(matrix) + 1

    rows = rng.permutation(n_rows)[: rng.integers(0, 9)]
    row_weights = rng.integers(0, 4, len(rows))
    scores = row_weights @ matrix[rows]
    expected = [
        (column, scores[column])
        for column in np.argsort(-scores, kind="stable")[:k]
        if scores[column]
    ]
    assert list(zip(*treap.best_columns(rows, row_weights, k), strict=True)) == expected


def test_treap_is_compact_and_search_prunes_low_scoring_ranges(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 200, (64, 30_000)) * (rng.random((64, 30_000)) < 0.2)
    matrix[:4, [77, 20_000]] = 1_000
    treap = K2Treap.build(*np.nonzero(matrix), matrix[matrix > 0])
    visited = []
    original_visit = K2Treap._visit
    assert len(treap.to_bytes()) < 2.5 * np.count_nonzero(matrix)
    monkeypatch.setattr(
        K2Treap,
        "_visit",
        lambda self, first, *args: visited.extend(first)
        or original_visit(self, first, *args),
    )
    assert treap.best_columns(np.arange(4), np.ones(4, np.int64), 2)[0].tolist() == [
        77,
        20_000,
    ]
    assert len(visited) < 30_000 / 10


@pytest.mark.parametrize("shard_bytes", [3_000, lexical_search.SHARD_BYTES])
def test_search_matches_brute_force_on_edge_cases_for_any_shard_size(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 3)
    texts = [
        *make_edge_case_texts(),
        *(prose(seed, 30) for seed in range(100, 160)),
        *[prose(7, 25)] * 30,
    ]
    ids = [*range(len(texts), 6, -1), 3, 3, None, -1, 2**62, 4]
    query_texts = [
        *EDGE_CASE_TEXTS,
        prose(7, 25).upper(),
        prose(101, 5),
        prose(102, 5),
        prose(102, 5),
        "unheard",
        prose(9, 30_000),
    ]
    query_ids = [*range(len(EDGE_CASE_TEXTS)), 20, None, 21, 21, 22, 4]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "score", "rank", "terms"
    )
    index = build_index(docs, shard_bytes=shard_bytes)
    assert (index.count() > 2) == (shard_bytes == 3_000)
    for k in (4, 40):
        result_df = search(
            index,
            with_conflicting_columns(
                items(spark, query_texts, query_ids), "doc_id", "query", "term"
            ),
            k,
        )
        expected = ranking_by_brute_force(
            zip(ids, texts, strict=True), zip(query_ids, query_texts, strict=True), k
        )
        assert Counter(map(tuple, result_df.collect())) == expected


def test_index_round_trips_through_parquet_with_string_ids(spark, tmp_path):
    docs = make_documents_df(spark, ["red fox", "red hen", "fox fox"]).selectExpr(
        "concat('d', doc_id) AS url", "text AS body"
    )
    build_index(docs, str(tmp_path / "index"), id_col="url", text_col="body")
    result_df = search(
        spark.read.parquet(str(tmp_path / "index")), items(spark, ["Fox!"])
    ).orderBy("rank")
    assert [row.doc_id for row in result_df.collect()] == ["d2", "d0"]


def test_term_in_every_document_of_large_corpus_has_zero_idf(spark):
    index = build_index(make_documents_df(spark, ["the"] * 600 + ["the end"]))
    assert [
        row[:3] for row in search(index, items(spark, ["the", "the end"])).collect()
    ] == [(1, 1, 600)]


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), ([None, "", "?!"], ["a"]), (["a", "b"], [])]
)
def test_search_returns_no_rows_without_documents_terms_or_queries(spark, texts, asked):
    assert (
        search(
            build_index(make_documents_df(spark, texts)), items(spark, asked)
        ).collect()
        == []
    )
