"""A text and a benchmark of 50 MiB, and near duplicates against the exact links of ten thousand documents."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest

from matchcast.llm import queries
from matchcast.llm.decontamination import find_contamination
from matchcast.runtime import scratch
from tests.llm.corpus import (
    WORDS,
    collect_sorted_by_id,
    make_documents_df,
    get_executed_plan,
    prose,
)

LONG_ID = 10**9
LONG_BYTES = 50 << 20
N_FILLERS = 6_600_000
ITEM = " ".join(f"marker{n}" for n in range(12))
# The token is made up for the test.
ENDING = f"token abcdef0123456789 {ITEM}"
N_WORDS = N_FILLERS + len(ENDING.split())

# What each report must say of the long text. Most of it can only be known at the text's very end.
EXPECTED = {
    queries.contamination_report: lambda row, _: (row["n_words"], row["n_hit"])
    == (N_WORDS, 12),
    queries.credential_report: lambda row, _: row["n_hex"] == 1,
    queries.quality_verdicts: lambda row, _: row["n_words"] == N_WORDS,
    queries.byte_bpe_round_trip: lambda row, data: row["decoded_sha256"]
    == hashlib.sha256(data).hexdigest(),
    queries.token_file_index: lambda row, data: N_WORDS < row["n_tokens"] <= len(data),
    queries.unigram_token_counts: lambda row, data: N_WORDS
    < row["n_tokens"]
    <= len(data),
    queries.quality_scores: lambda row, _: 0 <= row["score"] <= 1,
    queries.toxicity_scores: lambda row, _: 0 <= row["score"] <= 1,
    queries.best_matches: lambda row, _: row["score"] > 0,
    queries.near_duplicate_groups: lambda row, _: row["kept"]
    and row["n_shingles"] == N_WORDS - 4,
    queries.repeated_passages: lambda row, data: row["kept_sha256"]
    == hashlib.sha256(data).hexdigest(),
}


def compute_exact_components(texts):
    """Two sets with a similarity of 0.75 share a shingle within the rarest quarter of each, so no link is missed."""
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
        sets[doc_id] = {
            b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {b""}
    frequency = Counter(shingle for own in sets.values() for shingle in own)
    holders = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in sets}

    def root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, own in sets.items():
        rarest = sorted(own, key=lambda shingle: (frequency[shingle], shingle))[
            : len(own) // 4 + 1
        ]
        for other in {other for shingle in rarest for other in holders[shingle]}:
            low, high = sorted((root(doc_id), root(other)))
            if low != high and 4 * len(own & sets[other]) >= 3 * len(own | sets[other]):
                parent[high] = low
        for shingle in rarest:
            holders[shingle].append(doc_id)
    return {doc_id: root(doc_id) for doc_id in sets}


def test_minhash_finds_every_group_among_ten_thousand_documents(spark):
    folder = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    with ThreadPoolExecutor(1) as pool:
        found = pool.submit(
            lambda: collect_sorted_by_id(
                queries.near_duplicate_groups(spark, str(folder))
            )
        )
        expected = compute_exact_components(
            pd.read_parquet(folder / "documents.parquet")
            .set_index("doc_id")
            .text.fillna("")
        )
    assert len(set(expected.values())) < len(expected)
    assert {row["doc_id"]: row["component_id"] for row in found.result()} == expected


@pytest.fixture(scope="module")
def long_text():
    text = " ".join([*random.Random(0).choices(WORDS, k=N_FILLERS), ENDING])
    assert len(text.encode()) >= LONG_BYTES
    return text


@pytest.fixture(scope="module")
def started_reports(spark, long_text, tmp_path_factory):
    """The long text keeps one core busy, so the reports run side by side."""
    folder = tmp_path_factory.mktemp("long")
    sample = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    docs = pd.read_parquet(sample / "documents.parquet")
    long_row = docs.head(1).assign(
        doc_id=LONG_ID, text=long_text, n_chars=len(long_text)
    )
    pd.concat([docs, long_row]).to_parquet(folder / "documents.parquet", index=False)
    pd.read_parquet(sample / "labels.parquet").to_parquet(folder / "labels.parquet")
    pd.DataFrame({"item_id": ["last"], "text": [ITEM]}).to_parquet(
        folder / "benchmark.parquet"
    )

    def run(report):
        with scratch(spark, report.__name__):
            return [
                row
                for row in collect_sorted_by_id(report(spark, str(folder)))
                if row["doc_id"] == LONG_ID
            ]

    with ThreadPoolExecutor(4) as pool:
        yield {report: pool.submit(run, report) for report in EXPECTED}


@pytest.mark.parametrize("report", EXPECTED)
def test_a_report_takes_a_text_of_fifty_megabytes(started_reports, long_text, report):
    (row,), data = started_reports[report].result(), long_text.encode()
    row.pop("kept_text", None)
    is_right = EXPECTED[report](row, data)
    assert is_right, row


def test_a_benchmark_of_fifty_megabytes_takes_one_pass_over_the_documents(
    spark, long_text, tmp_path
):
    words = long_text.split()
    items = pd.Series(
        {
            str(start): " ".join(words[start : start + 100])
            for start in range(0, N_FILLERS, 100)
        }
    )
    pd.DataFrame({"item_id": items.index, "text": items.values}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    leaked = range(0, N_FILLERS, 33_000)
    texts = [
        f"before {' '.join(words[start + 5 : start + 25])} after" for start in leaked
    ]
    benchmark = spark.read.parquet(str(tmp_path / "benchmark.parquet"))
    found = find_contamination(
        make_documents_df(spark, [*texts, prose(1, 500)]), benchmark
    )
    assert get_executed_plan(found).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(found)
    assert [(row["n_hit"], row["item_ids"]) for row in collect_sorted_by_id(found)] == [
        *((20, [str(n)]) for n in leaked),
        (0, []),
    ]
