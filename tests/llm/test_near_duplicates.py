import random
import re
from itertools import combinations

import numpy as np
import pytest

from matchcast.llm import components, near_duplicates, tasks
from matchcast.llm.components import connected_components
from matchcast.llm.minhash import compute_shingle_sets, compute_minhash_signatures
from matchcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from matchcast.runtime import create_small_df
from tests.llm.corpus import (
    make_edge_case_texts,
    make_text_batch,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.work import measured


def shingles_of(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def components_by_brute_force(texts):
    shingle_sets, component_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_shingle_set_sizes_are_exact():
    for texts in (
        make_edge_case_texts(),
        [""],
        ["a"],
        ["a b", "a b c d e f", "A a a a a a a", "a b c d"],
    ):
        assert np.diff(compute_shingle_sets(make_text_batch(texts), 5)[1]).tolist() == [
            len(shingles_of(text)) for text in texts
        ]


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_minhash_estimates_jaccard_similarity_even_when_most_bins_are_densified(size):
    texts = [
        make_numbered_words(f"p{pair}-", 0, n)
        for pair in range(150)
        for n in (size, size * 3 // 4)
    ]
    signatures = compute_minhash_signatures(
        *compute_shingle_sets(make_text_batch(texts), 1), 128
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        0.75, abs=0.015
    )
    assert not (signatures[:-2] == signatures[2:]).any()


@pytest.mark.parametrize("edges_per_task", [4, 1000])
def test_connected_components_of_path_cycle_and_star_graphs(
    spark, monkeypatch, set_conf, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    path = random.Random(0).sample(range(20), 20)
    edges = [*zip(path, path[1:], strict=False), (30, 31), (31, 32), (32, 30), (40, 40)]
    edges += [(99, leaf) for leaf in range(50, 60)]
    actual = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 20), 0) | {31: 30, 32: 30} | dict.fromkeys(
        [*range(51, 60), 99], 50
    )


def test_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_LOOKUP_ROWS", 0)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3_000)
    rng = random.Random(0)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return " ".join(
            rng.choice("xy") if i in positions else word for i, word in enumerate(words)
        )

    threshold_texts = [
        make_numbered_words("t", 0, 104),
        make_numbered_words("t", 0, 79),
        make_numbered_words("u", 0, 104),
        make_numbered_words("u", 0, 78),
    ]
    chained_texts = [
        make_numbered_words("c", 12 * step, 12 * step + 100) for step in range(8)
    ]
    shared_prefix_texts = [
        f"{make_numbered_words('p', 0, 80)} {make_numbered_words(f'own{i}-', 0, 8 + i % 30)}"
        for i in range(90)
    ]
    mutated_texts = [
        replace_random_words(
            make_numbered_words("w", 0, 120).split(), rng.randint(2, 4)
        )
        for _ in range(90)
    ]
    texts = [
        *make_edge_case_texts(),
        "",
        "One two",
        "one\tTWO",
        "one two three",
        *threshold_texts,
        *chained_texts,
        *shared_prefix_texts,
        *mutated_texts,
    ]
    rng.shuffle(texts)

    rows = collect_sorted_by_id(
        find_near_duplicates(
            with_conflicting_columns(
                make_documents_df(spark, texts), "kept", "component_id"
            )
        )
    )
    assert [row["component_id"] for row in rows] == components_by_brute_force(texts)
    assert [row["n_shingles"] for row in rows] == [
        len(shingles_of(text)) for text in texts
    ]
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def make_templated_texts(n):
    """Generate n variants of a 300-word template with 20 slots, each filled with one of four words.

    Most pairs have a Jaccard similarity of about 0.6.
    """
    rng = random.Random(n)
    return [
        " ".join(
            f"w{i}" + (rng.choice("abcd") if i % 15 == 7 else "") for i in range(300)
        )
        for _ in range(n)
    ]


def test_templated_texts_are_grouped_exactly_without_quadratic_shuffle(spark):
    rows_shuffled = {}
    for n in (500, 2_000):
        with measured(spark) as metrics:
            rows = collect_sorted_by_id(
                find_near_duplicates(make_documents_df(spark, make_templated_texts(n)))
            )
        rows_shuffled[n] = sum(metrics.rows_shuffled)

        shingle_sets = list(map(shingles_of, make_templated_texts(n)))
        incidence = np.array(
            [
                [shingle in shingles for shingles in shingle_sets]
                for shingle in set().union(*shingle_sets)
            ],
            np.float32,
        )
        overlap = incidence.T @ incidence
        sizes = incidence.sum(axis=0)
        labels = np.arange(n)
        adjacency = 100 * overlap >= 75 * (sizes + sizes[:, None] - overlap)
        while (
            (min_labels := np.where(adjacency, labels, n).min(axis=1)) < labels
        ).any():
            labels = min_labels
        assert [row["component_id"] for row in rows] == labels.tolist() and 1 < len(
            set(labels)
        ) < n
    assert rows_shuffled[2_000] < 5 * rows_shuffled[500], rows_shuffled


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    first, second = prose(1, 100), prose(2, 100)
    texts = [first, first, f"{first} more", second, first, None, None]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, 2, 2, None, 3, 4]), "copy"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(None, first), (1, first), (2, second), (3, None), (4, None)]
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted_by_id(deduplicated_df)
    ] == expected


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_by_id(find_near_duplicates(make_documents_df(spark, []))) == []
    )
