"""Predefined corpus reports. Each takes ``(spark, data_dir)`` and processes a full table.

``data_dir`` contains Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). The
reports return counts and digests instead of the operators' large outputs, so that two runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.numeric import double_array_literal
from matchcast.llm import byte_bpe
from matchcast.llm.credentials import find_credentials
from matchcast.llm.decontamination import find_contamination
from matchcast.llm.expressions import joined_sha256
from matchcast.llm.lexical_search import build_index, search
from matchcast.llm.near_duplicates import find_near_duplicates
from matchcast.llm.quality_classifier import fit_quality_classifier, score_quality
from matchcast.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from matchcast.llm.repeats import remove_repeated_substrings
from matchcast.llm.tasks import resolve_tokenizer_path
from matchcast.llm.token_counts import UnigramVocabulary, count_tokens
from matchcast.llm.token_files import read_token_files, write_token_files
from matchcast.llm.toxicity import fit_toxicity, score_toxicity
from matchcast.llm.warc import read_warc, write_warc
from matchcast.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from matchcast.runtime import make_unique_path

BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
PASSAGE_WORDS = 50
MIN_QUALITY_SCORE = 0.7
MIN_TOXIC_SCORE = 0.5
EMBEDDING_GRID = QuantizationGrid(steps=64, offset=1_000_000)
STRONG_KINDS = ("assign", "access", "hex")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(one_in: int = 4, remainder: int = 2) -> Column:
    """Return a predicate for the holdout split, based on a hash of ``doc_id``. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % one_in == remainder,
        F.lit(False),
    )


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a classifier on the training split and add ``score``. Uses the log2 bucket of ``n_chars`` as metadata."""
    with_metadata = docs.withColumn("size_class", F.floor(F.log2("n_chars")))
    classifier = fit_quality_classifier(
        with_metadata, labels.filter(~held_out()), metadata=["size_class"]
    )
    return score_quality(with_metadata, classifier).drop("size_class")


def with_round_trip(docs: DataFrame) -> DataFrame:
    """Add byte-level BPE ``ids``, the token count, and SHA-256 digests of the ids and the decoded bytes."""
    bpe = byte_bpe.ByteBpe.from_rank_file(resolve_tokenizer_path(BYTE_VOCABULARY_FILE))
    return byte_bpe.encode_and_decode(docs, bpe).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": joined_sha256(F.col("ids")),
            "decoded_sha256": F.sha2("decoded_bytes", 256),
        }
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong credentials by kind, and list all reported spans as ``kind:start:end``.

    The span of a strong credential covers the full match, so an assignment's span starts at the variable name.
    """

    def to_sort_key(span: Column, position: Column) -> Column:
        start = (
            F.when(span["strong"], span["match_start"])
            .otherwise(span["start"])
            .alias("start")
        )
        return F.struct(
            start,
            ~span["strong"],
            position,
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, to_sort_key))
        return F.transform(
            sorted_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter("credentials", lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_credentials(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_kind, STRONG_KINDS),
        joined_sha256(
            format_spans(F.filter("credentials", lambda s: s["strong"]))
        ).alias("base_sha256"),
        F.array_join(format_spans(F.col("credentials")), ",").alias("spans"),
        F.size(F.filter("credentials", lambda s: s["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level vocabulary."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_round_trip(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report each document's removed bytes, spans and remaining text.

    ``n_passage_words`` also counts the words in repeated 50-word passages, regardless of their byte length.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_substrings(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passage_words",
        F.expr(
            "array_join(transform(removed_spans, s -> concat(s.start, ':', s.end)), ',') AS spans"
        ),
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("kept_text"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = make_unique_path(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(WORD_VOCABULARY_FILE),
        END_OF_DOCUMENT_ID,
        by_words=True,
    )
    stored_ids = read_token_files(spark, output_dir, packed=True)
    return stored_ids.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    forest = fit_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, forest).select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rule_score"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with the benchmark, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        joined_sha256(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. Use the held-out rows to evaluate the classifier."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return with_quality_score(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, using the 32k SentencePiece pieces and scores as a unigram vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY_FILE)
    )
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "n_tokens")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, then read back the record metadata for each page."""
    output_dir = make_unique_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus and return the top ten documents by BM25 for each benchmark item."""
    return search(
        build_index(read_corpus_table(spark, data_dir, "documents")),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's top 32 whitened components, their explained variance ratio and the whitening error."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    whitening = fit_whitening(embeddings, n_components=32, grid=EMBEDDING_GRID)
    components = whiten(embeddings, whitening).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return components.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        double_array_literal(whitening.explained)[F.col("pos")].alias("explained"),
        F.lit(identity_error(embeddings, whitening)).alias("identity_error"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and toxic passage count, holding out 20% of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = held_out(one_in=5, remainder=0)
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )
