import base64
import random

import pytest
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from matchcast.llm import byte_bpe, fragments
from matchcast.llm.queries import BYTE_VOCABULARY_FILE
from matchcast.llm.tasks import resolve_tokenizer_path
from matchcast.runtime import create_small_df
from tests.llm.corpus import (
    make_edge_case_texts,
    make_text_batch,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe.from_rank_file(resolve_tokenizer_path(BYTE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        resolve_tokenizer_path(BYTE_VOCABULARY_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_byte_table_matches_tokenizers_alphabet():
    assert sorted(byte_bpe.build_byte_to_char_table()) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )


def test_encode_matches_reference_ids_and_offsets_and_round_trips(
    spark, bpe, expected_ids
):
    texts = make_edge_case_texts()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "IDS", "starts", "decoded", "decoded_bytes"
    )
    rows = collect_sorted_by_id(byte_bpe.decode(byte_bpe.encode(docs_df, bpe), bpe))
    reference_tokenizer = Tokenizer.from_str(bpe.definition)
    for row, text in zip(rows, texts, strict=True):
        assert row["ids"] == expected_ids(text or "")
        assert (
            list(zip(row["starts"], row["ends"], strict=True))
            == reference_tokenizer.encode(text or "").offsets
        )
        assert (row["decoded"], row["text"], row["odd.name"]) == (
            text or "",
            text,
            "old",
        )


def test_fragment_splitting_preserves_ids_when_cache_overflows(
    bpe, expected_ids, monkeypatch
):
    monkeypatch.setattr(fragments, "MEMO_BYTES", 10_000)
    rng = random.Random(0)
    cached_tokenizer = fragments.tokenizer_memo(bpe.definition)
    alphabet = [
        *"  \n\n\tabs'.,!(1é語",
        "\u00a0",
        "\u0085",
        "\u2009",
        "\u3000",
        "\u1680",
        "\x1f",
        "'ll",
        "the",
    ]
    for _ in range(10):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(500)
        ]
        ids, offsets = cached_tokenizer(make_text_batch(texts))
        assert [
            ids[start:end].tolist()
            for start, end in zip(offsets, offsets[1:], strict=False)
        ] == list(map(expected_ids, texts))


def test_decode_handles_split_characters_and_invalid_ids(spark, bpe, expected_ids):
    ids = expected_ids("𓀀")
    rows = [(0, ids[:1]), (1, ids[1:]), (2, None), (3, [None, -5, 10**9])]
    head, tail, null_row, invalid_row = collect_sorted_by_id(
        byte_bpe.decode(
            create_small_df(spark, rows, "doc_id long, ids array<int>"), bpe
        )
    )
    assert (
        head["decoded"] == "\ufffd"
        and head["decoded_bytes"] + tail["decoded_bytes"] == "𓀀".encode()
    )
    assert (null_row["decoded"], invalid_row["decoded"]) == ("", "\ufffd" * 3)


def test_handles_invalid_utf8_and_empty_input(spark, bpe, expected_ids):
    invalid_utf8_df = spark.sql("SELECT 0 AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted_by_id(byte_bpe.encode(invalid_utf8_df, bpe).drop("text"))[0][
        "ids"
    ] == expected_ids("a\ufffdb")
    assert (
        collect_sorted_by_id(
            byte_bpe.decode(byte_bpe.encode(make_documents_df(spark, []), bpe), bpe)
        )
        == []
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.ByteBpe.from_ranks({b"a": 0})
