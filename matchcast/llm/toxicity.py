"""Detect toxic passages as maximal-scoring word segments, and score documents by their statistical significance.

Each word scores its token's log-odds (see ``lexicon``) minus a small cost, so the cumulative score of clean text drifts
downwards and a short toxic passage is detectable at any document length. Passages are tested against the extreme-value
distribution of clean text (see ``segments``), and Platt scaling maps a document's total surprise to a probability. Both
are fitted on out-of-fold scores so that they generalise to unseen text. Scoring is a single scan without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.expressions import sanitize_text
from matchcast.llm.labelled import sample_labelled_docs
from matchcast.llm.lexicon import Lexicon, TokenCounts, count_tokens_by_class
from matchcast.llm.minhash import compute_shingle_sets
from matchcast.llm.segments import ExtremeValues, Segments, find_maximal_segments
from matchcast.llm.tasks import stored, with_arrow_columns
from matchcast.llm.texts import (
    TERM_DELIMITER_MASK,
    Texts,
    Words,
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
)
from matchcast.operators.ranking import top_k_per_group

N_FOLDS = 4
SHINGLE_WORDS = 5
# Word scores are quantised to multiples of this many nats, so that sums are exact and independent of batching.
SCORE_UNIT = 2.0**-16
PASSAGES_SCHEMA = (
    "array<struct<start:bigint,end:bigint,log_odds:double,e_value:double>>"
)


@dataclass(frozen=True)
class ToxicityConfig:
    """Hyperparameters for fitting and applying the toxicity model.

    Training uses at most ``max_labelled_rows`` documents and selects from their ``max_tokens`` most frequent tokens,
    which bounds the model size. See ``TokenCounts.lexicon`` for ``prior``, ``min_gain`` and ``min_log_odds``. A higher
    ``word_cost`` shortens the clean gaps that a passage can span. A passage is significant if the expected number of
    passages scoring at least as high in a clean text of the same length is at most ``max_e_value``.
    """

    max_labelled_rows: int = 20_000
    max_tokens: int = 200_000
    prior: float = 2.0
    min_gain: float = 6.0
    min_log_odds: float = 2.0
    word_cost: float = 0.03
    max_e_value: float = 0.05

    def lexicon(self, counts: TokenCounts, held_out_fold: int | None = None) -> Lexicon:
        return counts.lexicon(
            self.prior, self.min_gain, self.min_log_odds, held_out_fold
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. A document's score is ``sigmoid(intercept + slope * log(1 + surprise))``."""

    settings: ToxicityConfig
    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float

    def apply(self, column: pa.Array) -> list:
        texts = Texts.of(column)
        words = texts.lowered().words(TERM_DELIMITER_MASK)
        segments = _find_scored_segments(
            words, self.lexicon.scores(words.distinct)[words.codes], self.settings
        )
        n_words = np.diff(words.bounds)
        rows = offsets_to_segment_ids(segments.bounds)
        logits = self.intercept + self.slope * np.log1p(
            self.chance.surprise(segments.scores, segments.bounds, n_words)
        )

        e_values = np.exp(self.chance.log_expected(segments.scores, n_words[rows]))
        significant = np.flatnonzero(e_values <= self.settings.max_e_value)
        continuation_offsets = np.flatnonzero(texts.data & 0xC0 == 0x80)
        byte_offsets = np.array(
            [
                texts.bounds[rows],
                words.starts[segments.starts],
                words.ends[segments.ends - 1],
            ]
        )[:, significant]
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        fields = {
            "start": starts - text_starts,
            "end": ends - text_starts,
            "log_odds": segments.scores[significant],
        }
        passages = pa.record_batch(
            {**fields, "e_value": e_values[significant]}
        ).to_struct_array()
        return [
            np.exp(-np.logaddexp(0, -logits)),
            to_list_array(np.searchsorted(significant, segments.bounds), passages),
        ]


def _find_scored_segments(
    words: Words, log_odds: np.ndarray, config: ToxicityConfig
) -> Segments:
    segments = find_maximal_segments(
        np.rint((log_odds - config.word_cost) / SCORE_UNIT).astype(np.int64),
        words.bounds,
    )
    return segments._replace(scores=segments.scores * SCORE_UNIT)


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Keep one document per label and minimum shingle hash, and assign each a cross-validation ``fold``.

    Without deduplication, every word in a heavily duplicated text would appear to predict its label.
    """

    def compute_min_hash(column: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(Texts.of(column), SHINGLE_WORDS)
        min_hashes = np.full(len(column), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes, offsets_to_segment_ids(offsets), shingles.view(np.int64)
        )
        return [min_hashes]

    hashed_df = with_arrow_columns(
        sample_df, "family long", compute_min_hash, F.col("text")
    )
    deduplicated_df = top_k_per_group(hashed_df, ["family", "label"], ["id"], 1, "copy")
    return deduplicated_df.select(
        "label", "text", F.pmod(F.xxhash64("family"), N_FOLDS).cast("int").alias("fold")
    )


def _score_out_of_fold_segments(
    sample_df: DataFrame, counts: TokenCounts, config: ToxicityConfig
) -> DataFrame:
    """Return each document's ``label``, ``n_words`` and segment ``scores``, using a lexicon fitted on other folds."""
    lexicons = [config.lexicon(counts, fold) for fold in range(N_FOLDS)]

    def score_segments(column: pa.Array, folds: pa.Array) -> list:
        words = Texts.of(column).lowered().words(TERM_DELIMITER_MASK)
        scores_by_fold = np.array(
            [lexicon.scores(words.distinct) for lexicon in lexicons]
        )
        segments = _find_scored_segments(
            words, scores_by_fold[folds.to_numpy()[words.rows], words.codes], config
        )
        return [np.diff(words.bounds), to_list_array(segments.bounds, segments.scores)]

    scored_df = with_arrow_columns(
        sample_df,
        "n_words long, scores array<double>",
        score_segments,
        F.col("text"),
        F.col("fold"),
    )
    return scored_df.select("label", "n_words", "scores")


def _fit_platt_scaling(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the logistic intercept and slope using Newton's method with a bounded step size.

    A weak Gaussian prior keeps the coefficients finite and favours a positive slope.
    """
    design = np.column_stack([np.ones(len(x)), x])
    prior_mean = np.array([-2.0, 2.0])
    prior_precision = 0.1
    coefs = prior_mean.copy()
    for _ in range(200):
        p = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = (design.T * (p * (1 - p))) @ design + prior_precision * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (p - labels) + prior_precision * (coefs - prior_mean)
        )
        coefs -= step / max(2 * np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-10:
            break
    return float(coefs[0]), max(float(coefs[1]), 0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    config: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on the full texts sampled by ``sample_labelled_docs``. Text is the only feature.

    Null and conflicting labels are dropped, and documents are deduplicated. If either class has no words, as with empty
    input, the lexicon is empty and every document gets the same score, which is low if there are no labels at all.
    """
    labelled_df = sample_labelled_docs(
        docs, labels, config.max_labelled_rows, id_col, text_col, label_col
    )
    sample_df = stored(_drop_near_duplicates(labelled_df))
    counts = count_tokens_by_class(sample_df, N_FOLDS, config.max_tokens)

    out_of_fold_df = stored(_score_out_of_fold_segments(sample_df, counts, config))
    agg_exprs = (
        "sum(n_words)",
        "sum(size(scores))",
        "sum(aggregate(scores, 0D, (total, score) -> total + score))",
    )
    null_model = ExtremeValues.fit(
        *(
            total or 0
            for total in out_of_fold_df.filter("label = 0")
            .selectExpr(*agg_exprs)
            .first()
        )
    )

    def compute_surprise(scores: pa.Array, n_words: pa.Array) -> list:
        offsets = sizes_to_offsets(scores.value_lengths().to_numpy())
        return [
            null_model.surprise(
                scores.flatten().to_numpy(), offsets, n_words.to_numpy()
            )
        ]

    surprise_df = with_arrow_columns(
        out_of_fold_df,
        "surprise double",
        compute_surprise,
        F.col("scores"),
        F.col("n_words"),
    )
    points = (
        surprise_df.select("surprise", "label")
        .toArrow()
        .sort_by([("surprise", "ascending"), ("label", "ascending")])
    )
    platt_coefs = _fit_platt_scaling(
        np.log1p(points["surprise"].to_numpy()), points["label"].to_numpy()
    )
    return ToxicityModel(config, config.lexicon(counts), null_model, *platt_coefs)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the document is toxic, and its significant ``passages``.

    Passages are non-overlapping and ordered by position. Each has ``start`` and ``end`` in code points, ``log_odds``
    and ``e_value``. A text with no positively scored word, including a null or empty text, has no passages and gets
    the model's minimum score. Identical texts, including duplicate rows, get identical results.
    """
    return with_arrow_columns(
        docs,
        f"score double, passages {PASSAGES_SCHEMA}",
        model.apply,
        sanitize_text(text_col),
    )
