"""Document quality filtering with two fixed heuristics and boosted trees trained on text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.boosted_trees import (
    FALLING,
    FREE,
    BoostingParams,
    TreeEnsemble,
    fit_boosted_trees,
    logistic,
)
from matchcast.llm.expressions import sanitize_text
from matchcast.llm.labelled import sample_labelled_docs
from matchcast.llm.tasks import with_arrow_columns
from matchcast.llm.text_statistics import (
    FEATURES,
    build_feature_matrix,
    compute_text_counts,
)
from matchcast.llm.texts import Texts

# Increasing any of these features must never raise the score, regardless of label noise.
MONOTONIC_CONSTRAINTS = dict.fromkeys(
    (
        "symbol_share",
        "capital_share",
        "exclamation_share",
        "dup_line_share",
        "repeat_share",
        "stutter_share",
    ),
    FALLING,
)
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _compute_counts(column: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts.of(column)
    return compute_text_counts(texts, texts.words())


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled_rows: int = 30_000,
    constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train boosted trees on at most ``max_labelled_rows`` labelled documents, collecting only their statistics.

    See ``labelled.sample_labelled_docs`` for how training rows are selected. With none, the model passes every text.
    """
    sample = sample_labelled_docs(
        docs, labels, max_labelled_rows, id_col, text_col, label_col
    )
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = with_arrow_columns(
        sample,
        schema,
        lambda column: build_feature_matrix(_compute_counts(column)).T,
        F.col("text"),
    )
    table = features_df.drop("text").toArrow().sort_by("id")
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_boosted_trees(
        features,
        table["label"].to_numpy(),
        [constraints.get(name, FREE) for name in FEATURES],
        params,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: TreeEnsemble,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``REPORTED_COUNTS`` columns, the model's ``rule_score`` (0 to 1), ``base_failed`` and ``kept``.

    ``base_failed`` is true if a text has too few words, or too many words in repeated trigrams. ``kept`` is true if it
    passes both rules and scores at least ``min_score``. A null or empty text has no words, so it fails. Each row is
    evaluated independently on its full text. Input columns with the same names as the outputs are replaced.
    """

    def compute_counts_and_score(column: pa.Array) -> list[np.ndarray]:
        counts = _compute_counts(column)
        return [
            *(counts[name] for name in REPORTED_COUNTS),
            logistic(model.log_odds(build_feature_matrix(counts))),
        ]

    schema = ", ".join(
        [*(f"{name} long" for name in REPORTED_COUNTS), "rule_score double"]
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    scored = with_arrow_columns(
        docs, schema, compute_counts_and_score, sanitize_text(text_col)
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("rule_score") >= min_score)}
    )
