"""Synthetic texts and DataFrames for the corpus operator tests."""

import random

import pyarrow as pa

from matchcast.llm.texts import Texts
from matchcast.runtime import create_small_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vor", "ñe", "ßi", "é", "dun", "pe")
WORDS = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", *SYLLABLES)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "It's 2024 – isn't it?  Two  spaces,\ttab\r\n\n\n end ",
    "no\u00a0 break\u3000 \u2003 wide \u0085 next\x1c \x00 nul\x0b\x0c",
    "日本語のテキスト 🙂🙂 e\u0301 \u0301 İstanbul ΟΔΟΣ. \ufeffmark ▁mark",
    "a.'s (b) <|endoftext|> c<|endoftext|>d",
]


def prose(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(WORDS) + rng.choice(["", "", "", "", "", ",", ".", ".\n"])
        for _ in range(n_words)
    )


def junk(seed, n_words):
    """Generate low-quality text: all caps, symbol-heavy or one repeated word, depending on the seed."""
    words = prose(seed, n_words).split()
    variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word}$$$" for word in words],
        [words[0]] * n_words,
    )
    return " ".join(variants[seed % 3])


def make_edge_case_texts():
    """Return the edge-case texts plus ordinary texts, a duplicate and a very long text."""
    return [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 40 * seed) for seed in range(1, 6)),
        prose(1, 40),
        prose(9, 200_000),
    ]


def make_documents_df(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_df(spark, rows, "doc_id long, text string").coalesce(2)


def make_labelled_corpus(spark, size=240):
    """Return documents, noisy labels and ground truth. One in 4 documents is junk and one in 20 labels is flipped."""
    true_labels = [int(i % 4 > 0) for i in range(size)]
    texts = [
        (prose if is_good else junk)(i, 60 + i % 90)
        for i, is_good in enumerate(true_labels)
    ]
    noisy_labels = [
        (i, 1 - is_good if i % 20 == 7 else is_good)
        for i, is_good in enumerate(true_labels)
    ]
    return (
        make_documents_df(spark, texts),
        create_small_df(spark, noisy_labels, "doc_id long, quality int"),
        true_labels,
    )


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's output columns and likely internal columns."""
    internal_names = (
        "key",
        "row",
        "id",
        "data",
        "size",
        "start",
        "node",
        "label",
        "spans",
        "odd.name",
    )
    return df.selectExpr(
        "*",
        *(f"'old' AS `{name}`" for name in dict.fromkeys((*names, *internal_names))),
    )


def collect_sorted_by_id(df, key="doc_id"):
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: -1 if row[key] is None else row[key]
    )


def make_text_batch(texts):
    return Texts.of(pa.array([text or "" for text in texts], pa.string()))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
