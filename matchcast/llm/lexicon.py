"""Log-odds with a Dirichlet prior for the tokens that are indicative of a document class.

A token is a whole word or a *stem*, a word prefix that generalises to unseen inflections and compounds. The prefix tree
is pruned to the tokens that are sufficiently predictive of the class, so each word matches at most one lexicon token.
Labels apply to whole documents, so token counts are capped per document: a single long text in a rare language is not
evidence about that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tasks import limit_batch_bytes, iter_row_slices
from matchcast.llm.texts import TERM_DELIMITER_MASK, Texts, factorize

MAX_STEM_LETTERS = 10
MAX_COUNT_PER_DOCUMENT = 8
# End-of-word marker appended to whole-word tokens. It never occurs inside a word.
WORD_END = " "


def _append_word_end(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(words.cast(pa.string()), WORD_END, "")


@dataclass(frozen=True)
class Lexicon:
    """Maps each token to its contribution to the log-odds of class 1. Words that match no token score 0."""

    log_odds: dict[str, float]

    def scores(self, words: pa.Array) -> np.ndarray:
        vocab = pa.array(self.log_odds.keys(), pa.string())
        values = np.array([*self.log_odds.values(), 0.0])
        whole_words = _append_word_end(words)
        stem_lengths = {
            len(token) for token in self.log_odds if not token.endswith(WORD_END)
        }
        forms = [
            whole_words,
            *(
                pc.utf8_slice_codeunits(whole_words, 0, length)
                for length in stem_lengths
            ),
        ]
        return values[
            pc.coalesce(*(pc.index_in(form, vocab) for form in forms))
            .fill_null(len(vocab))
            .to_numpy()
        ]


@dataclass(frozen=True)
class TokenCounts:
    """Capped counts indexed by ``[token, fold, label]``. ``parents`` holds the index of each token's parent stem.

    Token 0 is the empty stem, the root of the prefix tree.
    """

    tokens: pa.Array
    parents: np.ndarray
    depths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, counts: np.ndarray) -> "TokenCounts":
        """Build the prefix tree from ``tokens``, which must be sorted ascending and include all of their stems."""
        parent_stems = pc.utf8_slice_codeunits(
            pc.utf8_slice_codeunits(tokens, 0, -1), 0, MAX_STEM_LETTERS
        )
        depths = np.minimum(pc.utf8_length(tokens).to_numpy(), MAX_STEM_LETTERS + 1)
        return cls(tokens, pc.index_in(parent_stems, tokens).to_numpy(), depths, counts)

    def lexicon(
        self,
        prior: float,
        min_gain: float,
        min_log_odds: float,
        holdout_fold: int | None = None,
    ) -> Lexicon:
        """Select tokens of at least ``min_log_odds`` that each raise the label log-likelihood by ``min_gain``.

        Each token is smoothed with ``prior`` pseudo-counts, split between the classes in proportion to their sizes.
        The lexicon is empty unless both classes have words. Counts from ``holdout_fold``, if given, are excluded.
        """
        counts = (
            self.counts[:, np.arange(self.counts.shape[1]) != holdout_fold]
            .sum(axis=1)
            .astype(float)
        )
        if not len(counts) or not counts[0].all():
            return Lexicon({})
        class_shares = counts[0] / counts[0].sum()
        log_lifts = np.log(
            (counts / class_shares + prior)
            / (counts.sum(axis=1, keepdims=True) + prior)
        )
        log_odds = log_lifts[:, 1] - log_lifts[:, 0]
        selected = self._pruned(
            np.where(
                log_odds >= min_log_odds, (counts * log_lifts).sum(axis=1) - min_gain, 0
            )
        )
        return Lexicon(
            dict(
                zip(
                    self.tokens.take(selected).to_pylist(),
                    log_odds[selected].tolist(),
                    strict=True,
                )
            )
        )

    def _pruned(self, gains: np.ndarray) -> np.ndarray:
        """Return the indices of the prefix-free token set with the highest total gain. Ties favour longer tokens."""
        levels = [
            np.flatnonzero(self.depths == depth)
            for depth in range(1, MAX_STEM_LETTERS + 2)
        ]
        descendant_gains = np.zeros(len(gains))
        for level in reversed(levels):
            np.add.at(
                descendant_gains,
                self.parents[level],
                np.maximum(gains[level], descendant_gains[level]),
            )
        is_candidate = (gains > descendant_gains) & (self.depths > 0)
        is_covered = np.zeros(len(gains), bool)
        for level in levels:
            is_covered[level] = (is_covered | is_candidate)[self.parents[level]]
        return np.flatnonzero(is_candidate & ~is_covered)


def _count_in_batch(
    texts: pa.Array, group_ids: np.ndarray, count_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each ``token`` with its count per (fold, label) group: whole words, then stems by decreasing length."""
    words = Texts.of(texts).lowered().words(TERM_DELIMITER_MASK)
    tokens = _append_word_end(words.distinct)
    rows = words.rows
    codes = words.codes
    occurrences = None
    for depth in range(MAX_STEM_LETTERS + 1, -1, -1):
        if depth <= MAX_STEM_LETTERS:
            inverse, tokens = factorize(pc.utf8_slice_codeunits(tokens, 0, depth))
            codes = inverse[codes]
        inverse, pairs = factorize(rows << 32 | codes)
        rows, codes = np.divmod(pairs.to_numpy(), 1 << 32)
        occurrences = np.minimum(
            np.bincount(inverse, occurrences), MAX_COUNT_PER_DOCUMENT
        )
        counts = np.bincount(
            group_ids[rows] * len(tokens) + codes,
            occurrences,
            len(count_cols) * len(tokens),
        )
        batch = pa.record_batch(
            [tokens, *np.split(counts.astype(np.int64), len(count_cols))],
            ["token", *count_cols],
        )
        yield batch.filter(pc.greater_equal(pc.utf8_length(tokens), depth))


def count_tokens_by_class(
    docs: DataFrame, n_folds: int, max_tokens: int
) -> TokenCounts:
    """Count tokens in ``text`` by ``fold`` and ``label``, and collect the ``max_tokens`` most frequent in class 1."""
    count_cols = [
        f"fold{fold}_label{label}" for fold in range(n_folds) for label in (0, 1)
    ]

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                yield from _count_in_batch(
                    batch["text"][row_slice],
                    batch["cell"][row_slice].to_numpy(),
                    count_cols,
                )

    limit_batch_bytes(docs.sparkSession, n_slices=3)
    table = (
        docs.selectExpr("text", "2L * fold + int(label) AS cell")
        .mapInArrow(
            count_tokens,
            "token string, " + ", ".join(f"{name} long" for name in count_cols),
        )
        .groupBy("token")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("in_class", F.expr(" + ".join(count_cols[1::2])))
        .filter("in_class > 1")
        .orderBy(F.desc("in_class"), "token")
        .limit(max_tokens)
        .toArrow()
        .sort_by("token")
    )
    counts = np.column_stack([table[name].to_numpy() for name in count_cols]).reshape(
        -1, n_folds, 2
    )
    return TokenCounts.of(table["token"].combine_chunks(), counts)
