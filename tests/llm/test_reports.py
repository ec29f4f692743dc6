"""End-to-end tests for the built-in reports and the pipeline on the sample corpus."""

import hashlib
import os
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from matchcast.llm import queries
from matchcast.llm.byte_bpe import ByteBpe
from matchcast.llm.equivalent_sql import (
    BEST_MATCHES_SQL,
    CONTAMINATION_SQL,
    WARC_RECORDS_SQL,
)
from matchcast.llm.tasks import stored, resolve_tokenizer_path
from matchcast.llm.token_counts import UnigramVocabulary
from matchcast.runtime import checkpoint_to_shared_dir, scratch
from matchcast.sources import files
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    junk,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import components_by_brute_force
from tests.llm.test_repeats import removal_by_brute_force
from tests.llm.test_token_counts import build_unigram_tokenizer
from tests.llm.test_whitening import assert_same_up_to_signs, whitening_by_brute_force
from tests.support import assert_same_rows, to_pandas

REPORTS = (
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.credential_report,
    queries.byte_bpe_round_trip,
    queries.token_file_index,
    queries.quality_verdicts,
    queries.contamination_report,
    queries.quality_scores,
    queries.unigram_token_counts,
    queries.warc_round_trip,
    queries.best_matches,
    queries.whitened_embeddings,
)


@pytest.fixture(scope="module")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return (
        pd.read_parquet(f"{corpus_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.fillna("")
        .tolist()
    )


@pytest.fixture(scope="module")
def rows_of(spark, corpus_dir):
    def run_report(report):
        report_pdf = to_pandas(report(spark, corpus_dir))
        return report_pdf.sort_values(report_pdf.columns[0], ignore_index=True)

    with ThreadPoolExecutor(3) as pool:
        futures = {report: pool.submit(run_report, report) for report in REPORTS}
        yield lambda report: futures[report].result()


def compute_sha256(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.contamination_report, CONTAMINATION_SQL),
        (queries.warc_round_trip, WARC_RECORDS_SQL),
        (queries.best_matches, BEST_MATCHES_SQL),
    ],
    ids=["contamination", "warc", "search"],
)
def test_report_matches_equivalent_sql(rows_of, corpus_dir, report, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        assert_same_rows(
            rows_of(report),
            conn.sql(statement).to_arrow_table().to_pandas(),
            tolerance=0,
        )


def test_strong_credentials_match_reference_regexes(rows_of, texts):
    patterns = {
        "assign": (
            r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    report_pdf = rows_of(queries.credential_report)
    for row, text in zip(report_pdf.itertuples(), texts, strict=True):
        spans = [
            (kind, *m.span())
            for kind, (pattern, min_length) in patterns.items()
            for m in re.finditer(pattern, text)
            if len(m[1]) >= min_length
        ]
        formatted_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert (row.base_sha256, row.n_assign + row.n_access + row.n_hex) == (
            compute_sha256(formatted_spans),
            len(spans),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert report_pdf.n_hex.sum() > 0


def test_credential_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are dummy credentials.
    cases = {
        '🙂 token = "0123456789abcdef"': ("assign:2:27,hex:11:27",) * 2,
        "Api_Key:AKIAMADEUPMADEUP00": ("assign:0:26,access:8:26",) * 2,
        "user=secret=made-up-value": ("assign:5:25", "assign:5:25,user:5:11"),
        "user=ann password=pass1": ("", "user:5:8,short_secret:18:23"),
    }
    pd.DataFrame({"doc_id": range(len(cases)), "text": list(cases)}).to_parquet(
        tmp_path / "documents.parquet"
    )
    actual = [
        (row["base_sha256"], row["spans"])
        for row in collect_sorted_by_id(queries.credential_report(spark, str(tmp_path)))
    ]
    assert actual == [
        (compute_sha256([base_spans]), spans) for base_spans, spans in cases.values()
    ]


def test_token_reports_match_reference_tokenizers(rows_of, texts):
    bpe_tokenizer = Tokenizer.from_str(
        ByteBpe.from_rank_file(
            resolve_tokenizer_path(queries.BYTE_VOCABULARY_FILE)
        ).definition
    )
    round_trip_pdf = rows_of(queries.byte_bpe_round_trip)
    assert list(round_trip_pdf.ids_sha256) == [
        compute_sha256(bpe_tokenizer.encode(text).ids) for text in texts
    ]
    assert list(round_trip_pdf.decoded_sha256) == [
        compute_sha256([text]) for text in texts
    ]

    word_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.WORD_VOCABULARY_FILE))
    )
    index_pdf = rows_of(queries.token_file_index)
    packed_ids = [
        b"".join(i.to_bytes(4, "little") for i in (*word_tokenizer.encode(text).ids, 2))
        for text in texts
    ]
    assert list(index_pdf.ids_crc32) == list(map(zlib.crc32, packed_ids))
    assert list(index_pdf.start) == list(
        index_pdf.n_tokens.cumsum() - index_pdf.n_tokens
    )

    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(queries.PIECE_VOCABULARY_FILE)
    )
    normalised = SentencePieceProcessor(model_proto=vocabulary.normaliser).normalize(
        texts
    )
    counts = [
        len(encoding.ids)
        for encoding in map(build_unigram_tokenizer(vocabulary).encode, normalised)
    ]
    assert list(rows_of(queries.unigram_token_counts).n_tokens) == counts


def test_warc_report_handles_mostly_revisit_records(spark, tmp_path):
    bodies = [None, "", "x" * 999, "é" * 500, *(prose(seed, 200) for seed in range(20))]
    html = [bodies[3 if i % 3 == 0 else i * i % 29 % len(bodies)] for i in range(600)]
    pages = pd.DataFrame(
        {"page_id": range(600), "url": "https://example.test/", "html": html}
    )
    pages.to_parquet(tmp_path / "pages.parquet")
    payloads = [(body or "").encode() for body in html]
    last_id_by_payload = {
        payload: i for i, payload in enumerate(payloads) if len(payload) >= 1000
    }
    for i, row in enumerate(
        rows := collect_sorted_by_id(
            queries.warc_round_trip(spark, str(tmp_path)), "page_id"
        )
    ):
        expected_record = (
            ("response", None)
            if last_id_by_payload.get(payloads[i], i) == i
            else ("revisit", last_id_by_payload[payloads[i]])
        )
        assert tuple(row.values()) == (
            i,
            len(payloads[i]),
            hashlib.sha1(payloads[i]).hexdigest(),
            *expected_record,
        )
    assert (
        len(rows) == 600 and sum(row["record_type"] == "revisit" for row in rows) > 400
    )


def test_duplicate_reports_match_brute_force(rows_of, texts):
    groups_pdf = rows_of(queries.near_duplicate_groups)
    removal_by_text = removal_by_brute_force(texts, 400)
    assert (
        list(groups_pdf.component_id)
        == list(groups_pdf.doc_id[components_by_brute_force(texts)])
        and not groups_pdf.kept.all()
    )
    expected = [
        (len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for spans, kept_bytes in map(removal_by_text.get, texts)
    ]
    assert (
        list(
            rows_of(queries.repeated_passages)[["n_spans", "kept_sha256"]].itertuples(
                index=False
            )
        )
        == expected
    )


def test_quality_reports_agree_with_labels(rows_of, corpus_dir):
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    scores = rows_of(queries.quality_scores)
    verdicts = rows_of(queries.quality_verdicts)
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert (
        scores.merge(labels).query("held_out").eval("predicted == quality").mean()
        >= 0.9
    )
    assert (
        verdicts.merge(labels).query("not base_failed").eval("kept == quality").mean()
        >= 0.9
    )


def test_whitening_report_matches_brute_force(rows_of, corpus_dir):
    vectors = (
        pd.read_parquet(f"{corpus_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding.tolist()
    )
    whitened, deviations, explained = whitening_by_brute_force(vectors, 32)
    report_pdf = rows_of(queries.whitened_embeddings)
    pivoted_pdf = report_pdf.pivot(index="vec_id", columns="component")
    assert list(pivoted_pdf.whitened.columns) == list(range(1, 33)) and set(
        report_pdf.n
    ) == {len(vectors)}
    assert_same_up_to_signs(pivoted_pdf.whitened.to_numpy(), whitened)
    assert (
        pivoted_pdf.deviation.to_numpy().T == deviations
    ).all() and report_pdf.identity_error.between(0, 1e-12).all()
    np.testing.assert_allclose(
        pivoted_pdf.explained, np.tile(explained, (len(vectors), 1))
    )


def test_toxicity_report_is_accurate_on_held_out_labels(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    scores = to_pandas(queries.toxicity_scores(spark, str(data_dir)))
    assert sorted(scores.doc_id) == sorted(
        pd.read_parquet(data_dir / "documents.parquet").doc_id
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    predictions_by_label = (
        scores.merge(pd.read_parquet(data_dir / "labels.parquet"))
        .query("held_out")
        .groupby("toxic")
        .predicted
    )
    assert (
        predictions_by_label.mean()[0] <= 0.02 and predictions_by_label.mean()[1] >= 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark):
    docs, labels, _ = make_labelled_corpus(spark, size=60)
    docs = docs.selectExpr("*", "length(text) AS n_chars")
    flipped_labels = labels.withColumn(
        "quality", (labels.quality + queries.held_out().cast("int")) % 2
    )
    assert collect_sorted_by_id(
        queries.with_quality_score(docs, labels)
    ) == collect_sorted_by_id(queries.with_quality_score(docs, flipped_labels))


# A synthetic benchmark item and a dummy secret.
ITEM = prose(900, 15)
SECRET = "0123456789abcdef" * 2
INJECTED_DOCS = {
    1000: junk(3, 100),
    1001: f"{prose(1, 61)} more",
    1002: f"{prose(901, 60)} {ITEM} {prose(902, 20)}",
    1003: f'{prose(903, 90)} token = "{SECRET}"',
    1004: prose(904, 50_000),
    None: prose(905, 80),
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs, labels, _ = make_labelled_corpus(spark)
    injected_df = make_documents_df(
        spark, [*INJECTED_DOCS.values(), INJECTED_DOCS[1003]], [*INJECTED_DOCS, 1003]
    )
    metadata_exprs = (
        "'en' AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    )
    corpus_df = docs.union(injected_df).selectExpr("*", *metadata_exprs)
    with_conflicting_columns(corpus_df, "score", "ids", "text_hash").write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels.where("doc_id % 20 != 7").write.parquet(str(data_dir / "labels.parquet"))
    make_documents_df(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_pipeline_stage_affects_only_its_target_documents(
    spark, planted_dir, monkeypatch
):
    def store_and_capture(docs):
        stage_outputs.append(checkpoint_to_shared_dir(stored_df := stored(docs)))
        return stored_df

    stage_outputs = []
    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    with scratch(spark, "test"):
        final_df = corpus_pipeline.run(spark, planted_dir)
        encoded_rows, (scratch_dir, output_dir_name, *_) = collect_sorted_by_id(
            final_df
        ), final_df.inputFiles()[0].rsplit("/", 3)
        assert files.list_names(spark, scratch_dir) == [output_dir_name]
    assert {tuple(df.columns) for df in stage_outputs[:4]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    filtered, deduplicated, decontaminated, redacted = (
        {row["doc_id"]: row["text"] for row in collect_sorted_by_id(df)}
        for df in stage_outputs[:4]
    )

    assert set(filtered) == {*(i for i in range(240) if i % 4), *INJECTED_DOCS} - {1000}
    assert set(filtered) - set(deduplicated) == {1001} and stage_outputs[
        1
    ].count() == len(deduplicated)
    assert [i for i in deduplicated if decontaminated[i] != deduplicated[i]] == [
        1002
    ] and ITEM not in decontaminated[1002]
    assert [i for i in decontaminated if redacted[i] != decontaminated[i]] == [
        1003
    ] and SECRET not in redacted[1003]
    assert stage_outputs[3].where("n_chars != length(text)").isEmpty()
    assert [row["doc_id"] for row in encoded_rows if row["lossless"]] == list(redacted)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_rows_and_empty_input(spark, planted_dir, name, stage):
    metadata_exprs = "text AS lang", "text AS source", "doc_id * 0 AS n_chars"
    nulls_df = make_documents_df(spark, [None, ""], [None, 5000]).selectExpr(
        "*", *metadata_exprs
    )
    rows = collect_sorted_by_id(
        stage(
            spark,
            with_conflicting_columns(nulls_df, "score", "ids", "sha", "text_hash"),
            planted_dir,
        )
    )
    assert (
        [row["n_tokens"] for row in rows] == [0, 0]
        if name == "byte_bpe"
        else rows == collect_sorted_by_id(nulls_df)
    )
    assert collect_sorted_by_id(stage(spark, nulls_df.limit(0), planted_dir)) == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[2:])
def test_stages_after_deduplication_transform_duplicate_rows_identically(
    spark, planted_dir, name, stage
):
    metadata_exprs = (
        "'en' AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    duplicates_df = make_documents_df(
        spark, [f"{INJECTED_DOCS[1002]} {INJECTED_DOCS[1003]}"] * 2, [7, 7]
    ).selectExpr("*", *metadata_exprs)
    first, second = collect_sorted_by_id(stage(spark, duplicates_df, planted_dir))
    assert first == second != collect_sorted_by_id(duplicates_df)[0]
