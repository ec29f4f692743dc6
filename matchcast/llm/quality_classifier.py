"""Document quality scoring with a factorisation machine over hashed words, text statistics and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.expressions import sanitize_text
from matchcast.llm.factorisation_machine import (
    AdaGradParams,
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from matchcast.llm.labelled import sample_labelled_docs
from matchcast.llm.tasks import WorkerSingleton, with_arrow_columns
from matchcast.llm.text_statistics import (
    FEATURES,
    build_feature_matrix,
    compute_text_counts,
)
from matchcast.llm.texts import Texts, sizes_to_offsets, to_list_array

# Feature vector layout: text statistics, then metadata hash buckets, then word hash buckets.
METADATA_BUCKETS = 1 << 10
WORD_BUCKETS = 1 << 14
WORD_FEATURE_OFFSET = len(FEATURES) + METADATA_BUCKETS
FEATURE_DIM = WORD_FEATURE_OFFSET + WORD_BUCKETS

# Keep a statistic with low variance in the training data from dominating the other features of an outlier text.
MIN_STDDEV = 0.1
MAX_Z_SCORE = 6.0


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine with its standardisation parameters and the metadata columns used in training."""

    machine: FactorisationMachine
    centre: np.ndarray
    scale: np.ndarray
    metadata: tuple[str, ...]


def _hash_metadata(metadata_cols: Sequence[str]) -> Column:
    """Hash each metadata column to a bucket, treating every value, including null, as a category."""
    hashes = (
        F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata_cols
    )
    return F.array(*(F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes)).cast(
        "array<bigint>"
    )


def _extract_features(column: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse feature vectors. Word features are square roots of relative frequencies, giving unit L2 norm."""
    texts = Texts.of(column)
    words = texts.words()
    statistics = build_feature_matrix(compute_text_counts(texts, words))
    categories = metadata.flatten().to_numpy().reshape(len(texts), -1)
    flat_indices = words.rows * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).astype(
        np.int64
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_ids, buckets = np.divmod(flat_indices, WORD_BUCKETS)
    word_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))

    dense_columns = np.hstack(
        [np.tile(np.arange(len(FEATURES)), (len(texts), 1)), len(FEATURES) + categories]
    )
    dense_values = np.hstack([statistics, np.ones(categories.shape)])
    insert_at = np.repeat(word_offsets[:-1], dense_columns.shape[1])
    return SparseRows(
        word_offsets + dense_columns.shape[1] * np.arange(len(texts) + 1),
        np.insert(WORD_FEATURE_OFFSET + buckets, insert_at, dense_columns.ravel()),
        np.insert(
            np.sqrt(counts / np.diff(words.bounds)[row_ids]),
            insert_at,
            dense_values.ravel(),
        ).astype(np.float32),
    )


def _get_statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.bounds[:-1, None] + np.arange(len(FEATURES))


def _standardise_features(
    rows: SparseRows, centre: np.ndarray, scale: np.ndarray
) -> SparseRows:
    values = rows.values.copy()
    indices = _get_statistic_indices(rows)
    values[indices] = np.clip(
        (values[indices] - centre) / scale, -MAX_Z_SCORE, MAX_Z_SCORE
    )
    return SparseRows(rows.bounds, rows.columns, values)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled_rows: int = 12_000,
    params: AdaGradParams = AdaGradParams(),
) -> QualityClassifier:
    """Train on at most ``max_labelled_rows`` labelled documents; ``metadata`` names categorical columns of ``docs``.

    Features are extracted on the executors, and only they are collected to the driver: at most ``FEATURE_DIM`` values
    per document, regardless of its length. See ``labelled.sample_labelled_docs`` for how training rows are selected.
    With no training rows, every text scores 0.9.
    """

    def compute_features(column: pa.Array, categories: pa.Array) -> list[pa.Array]:
        rows = _extract_features(column, categories)
        return [
            to_list_array(rows.bounds, rows.columns),
            to_list_array(rows.bounds, rows.values),
        ]

    categories = _hash_metadata(metadata).alias("metadata")
    sample = sample_labelled_docs(
        docs, labels, max_labelled_rows, id_col, text_col, label_col, categories
    )
    schema = "columns array<smallint>, values array<float>"
    features_df = with_arrow_columns(
        sample, schema, compute_features, F.col("text"), F.col("metadata")
    )
    table = features_df.drop("text", "metadata").toArrow().sort_by("id")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    offsets = sizes_to_offsets(columns.value_lengths().to_numpy())
    rows = SparseRows(
        offsets, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )

    statistics = (
        rows.values[_get_statistic_indices(rows)]
        if len(table)
        else np.zeros((1, len(FEATURES)))
    )
    centre = statistics.mean(axis=0)
    scale = np.maximum(statistics.std(axis=0), MIN_STDDEV)
    model = fit_factorisation_machine(
        _standardise_features(rows, centre, scale),
        table["label"].to_numpy(),
        FEATURE_DIM,
        params,
    )
    return QualityClassifier(model, centre, scale, tuple(metadata))


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability that a document's label is 1, replacing any column of that name.

    The score depends only on the full text and the classifier's metadata columns, so identical rows score the same.
    A null or empty text is scored as a text with no words.
    """
    shared_classifier = WorkerSingleton(docs.sparkSession, lambda: classifier)

    def predict(column: pa.Array, categories: pa.Array) -> list[np.ndarray]:
        model = shared_classifier.get()
        return [
            model.machine.chance(
                _standardise_features(
                    _extract_features(column, categories), model.centre, model.scale
                )
            )
        ]

    return with_arrow_columns(
        docs,
        "score double",
        predict,
        sanitize_text(text_col),
        _hash_metadata(classifier.metadata),
    )
