"""Language-independent count and ratio features that describe the structure of a text."""

import string

import numpy as np

from matchcast.llm.texts import Texts, Words, make_byte_mask, factorize, segment_sums

SYMBOL_MASK = make_byte_mask(b"#*$%&|<>")
LINE_FEED_MASK = make_byte_mask(b"\n")
UTF8_START_MASK = ~make_byte_mask(bytes(range(0x80, 0xC0)))
WORD_CHAR_MASKS = {
    "word_chars": UTF8_START_MASK,
    "n_symbols": SYMBOL_MASK,
    "n_capitals": make_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": make_byte_mask(string.digits.encode()),
    "n_exclamations": make_byte_mask(b"!"),
    "n_stops": make_byte_mask(b".,;:?"),
}
REPEAT_NGRAM_SIZE = 3

# Maps each ratio feature to the names of its (numerator, denominator) counts.
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
}
FEATURES = ("log_words", "variety", *RATIO_FEATURES)


def _count_lines(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    lines = texts.words(LINE_FEED_MASK)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    n_codes = max(len(lines.distinct), 1)
    n_lines = np.bincount(lines.rows[has_words], minlength=len(texts))
    n_unique = np.bincount(
        np.unique((lines.rows * n_codes + lines.codes)[has_words]) // n_codes,
        minlength=len(texts),
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_unique}


def _count_repetitions(words: Words) -> dict[str, np.ndarray]:
    """Count repetitions per text. N-grams get exact ids, not hashes: first unigrams, then bigrams, and so on."""
    n_texts = len(words.bounds) - 1
    vocab_size = max(len(words.distinct), 1)
    rows = words.rows
    unigram_ids, distinct_keys = factorize(rows * vocab_size + words.codes)
    starts = np.flatnonzero(
        rows[REPEAT_NGRAM_SIZE - 1 :] == rows[: -(REPEAT_NGRAM_SIZE - 1)]
    )
    ngram_ids = unigram_ids[starts]
    for offset in range(1, REPEAT_NGRAM_SIZE):
        ngram_ids, _ = factorize(ngram_ids * vocab_size + words.codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_ngram = np.zeros(len(rows), bool)
    in_repeated_ngram[starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return {
        "n_repeat_words": np.bincount(rows[in_repeated_ngram], minlength=n_texts),
        "n_stutters": np.bincount(
            rows[1:][unigram_ids[1:] == unigram_ids[:-1]], minlength=n_texts
        ),
        "n_distinct_words": np.bincount(
            distinct_keys.to_numpy() // vocab_size, minlength=n_texts
        ),
    }


def compute_text_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """Return per-text counts of words, lines, word characters by class, and repetitions.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words in a trigram
    that occurs at least twice in the text. ``n_stutters`` counts words equal to the preceding word.
    """
    vocabulary = Texts.of(words.distinct)
    char_counts = {
        name: segment_sums(vocabulary.count(byte_mask)[words.codes], words.bounds)
        for name, byte_mask in WORD_CHAR_MASKS.items()
    }
    return {
        "n_words": np.diff(words.bounds),
        **char_counts,
        **_count_lines(texts, words),
        **_count_repetitions(words),
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per name in ``FEATURES``.

    A ratio with a zero denominator is 0. ``variety`` compares distinct and total word counts on a log scale, because
    the plain type-token ratio falls with text length.
    """
    ratios = (
        counts[numer] / np.maximum(counts[denom], 1)
        for numer, denom in RATIO_FEATURES.values()
    )
    variety = np.log1p(counts["n_distinct_words"]) / np.log1p(
        np.maximum(counts["n_words"], 1)
    )
    return np.column_stack([np.log1p(counts["n_words"]), variety, *ratios])
