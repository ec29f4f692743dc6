"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns the ``documents`` schema and ignores extra columns, regardless
of their names. Empty input produces empty output, null text is treated as an empty string, and text is never truncated.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm.credentials import redact_credentials
from matchcast.llm.decontamination import decontaminate
from matchcast.llm.near_duplicates import drop_near_duplicates
from matchcast.llm.queries import (
    MIN_QUALITY_SCORE,
    read_corpus_table,
    with_quality_score,
    with_round_trip,
)
from matchcast.llm.tasks import stored
from matchcast.runtime import run_materialized_steps

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and recompute ``n_chars`` for the rows whose text changed."""
    transformed_df = transform(
        docs.select(*DOCUMENT_COLUMNS, F.xxhash64("text").alias("text_hash"))
    )
    n_chars = F.when(
        F.xxhash64("text") == F.col("text_hash"), F.col("n_chars")
    ).otherwise(F.length("text"))
    return transformed_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-scoring documents.

    Duplicate rows get the same score, and rows with a null id are still scored. If there are no labelled documents,
    all rows are kept.
    """
    scored_df = with_quality_score(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "labels")
    )
    return scored_df.filter(F.col("score") >= MIN_QUALITY_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster and one copy of any duplicate row.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly contaminated. Other rows are unchanged."""
    return _apply_text_transform(
        docs,
        lambda df: decontaminate(df, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and their linked parts with a placeholder, leaving other rows unchanged and dropping none."""
    return _apply_text_transform(docs, redact_credentials)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ``ids`` (no tokens for null text); ``lossless`` is true if they decode to the text."""
    encoded_df = with_round_trip(
        docs.select(
            *DOCUMENT_COLUMNS, F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha")
        )
    )
    lossless = (F.col("decoded_sha256") == F.col("sha")).alias("lossless")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        lossless,
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory.

    A stage's intermediate tables and materialized input are cleaned up when it finishes, so only the final output
    remains.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_materialized_steps(
        read_corpus_table(spark, sf_dir, "documents"), steps, stored
    )
