"""Count the tokens a unigram tokenizer would produce, without materialising them."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from matchcast.llm.expressions import sanitize_text
from matchcast.llm.fragments import (
    FragmentCache,
    find_punctuation_splits,
    splits_any_token,
    nowhere,
)
from matchcast.llm.tasks import WorkerSingleton, with_arrow_columns
from matchcast.llm.texts import Texts, segment_sums

WORD_BOUNDARY_MARKER = "▁"
# Unigram tokenizers score an unknown character this much below their least likely piece.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores. A text is tokenised as the segmentation with the highest total score.

    With ``byte_fallback``, an unknown character counts as one token per byte; otherwise consecutive unknown characters
    count as a single token. ``normaliser`` is a serialised SentencePiece model whose normalisation is applied first.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normaliser: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramVocabulary":
        """Load the non-special pieces and their scores from a SentencePiece model file.

        A BPE model stores negated merge ranks as scores. Its token counts will be those of a unigram tokenizer with
        the same pieces and scores, which differ from the counts produced by applying the BPE merges.
        """
        proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=proto)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(f(i) for f in special_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), proto)


def _word_marker_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte of each run of word boundary markers."""
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    mask = np.zeros(len(data), bool)
    mask[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    mask[3:] &= ~mask[:-3]
    return mask


def _word_boundary_split_mask(data: np.ndarray) -> np.ndarray:
    return _word_marker_split_mask(data) | find_punctuation_splits(data)


class ViterbiCounter:
    """Count the pieces on the Viterbi path through the lattice of vocabulary matches."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._matcher = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._normaliser = (
            SentencePieceProcessor(model_proto=vocabulary.normaliser)
            if vocabulary.normaliser
            else None
        )
        # If no piece spans a position, every path passes through it, so the two sides can be decoded independently.
        # Runs of unknown characters must also stay intact when they count as a single token.
        rules = [_word_boundary_split_mask] if vocabulary.byte_fallback else []
        rules += (
            [_word_marker_split_mask]
            if vocabulary.byte_fallback or WORD_BOUNDARY_MARKER in vocabulary.scores
            else []
        )
        split_rule = next(
            (rule for rule in rules if not splits_any_token(rule, vocabulary.scores)),
            nowhere,
        )
        self._memo = FragmentCache(split_rule, lambda fragment: [self._count(fragment)])

    def __call__(self, column: pa.Array) -> np.ndarray:
        if self._normaliser is not None:
            column = pa.array(
                self._normaliser.normalize(column.to_pylist()), pa.large_string()
            )
        return segment_sums(*self._memo(Texts.of(column)))

    def _count(self, text: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of ``text``.

        Matches are ordered by end position, longest first. Only a strictly higher score replaces the current best,
        so ties resolve to the earliest start.
        """
        scores = self._vocabulary.scores
        byte_fallback = self._vocabulary.byte_fallback
        path_scores, token_counts = [0.0], [0]
        matches = self._matcher.iter(text)
        match_end, match = next(matches, (None, None))
        prev_unknown = False
        for position, character in enumerate(text):
            best_score, count = -math.inf, 0
            while match_end == position:
                start = position + 1 - match[0]
                if (score := path_scores[start] + match[1]) > best_score:
                    best_score, count = score, token_counts[start] + 1
                match_end, match = next(matches, (None, None))
            is_unknown = (
                character not in scores
                and path_scores[position] + self._unknown_score > best_score
            )
            if is_unknown:
                best_score = path_scores[position] + self._unknown_score
                count = token_counts[position] + (
                    len(character.encode()) if byte_fallback else not prev_unknown
                )
            prev_unknown = is_unknown
            path_scores.append(best_score)
            token_counts.append(count)
        return token_counts[-1]


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``n_tokens`` column. BOS and EOS tokens are not counted.

    Scores are summed in double precision and ties resolve to the longest final piece, matching the unigram model of
    the tokenizers library. A null or empty text has 0 tokens. Rows are counted independently and without truncation.
    """
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    counter = WorkerSingleton(docs.sparkSession, ViterbiCounter, vocabulary)
    return with_arrow_columns(
        docs,
        "n_tokens long",
        lambda column: [counter.get()(column)],
        sanitize_text(text_col),
    )
