import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchcast.llm.fragments import tokenizer_memo
from matchcast.llm.queries import WORD_VOCABULARY_FILE
from matchcast.llm.tasks import resolve_tokenizer_path
from matchcast.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    make_edge_case_texts,
    make_text_batch,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(WORD_VOCABULARY_FILE)))


def write(docs_df, folder, end_id=2, **options):
    return write_token_files(
        docs_df,
        str(folder),
        resolve_tokenizer_path(WORD_VOCABULARY_FILE),
        end_id,
        **options,
    )


def test_shards_contain_all_token_ids_in_document_order(spark, tmp_path, tokenizer):
    texts = [
        *reversed(make_edge_case_texts()),
        *(prose(seed, 9) for seed in range(200)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts).orderBy("text"), "n_tokens"
    )
    folder = tmp_path / "with space"
    shards = collect_sorted_by_id(
        write(docs_df, folder, by_words=True, docs_per_range=60, tokens_per_shard=1000),
        "base",
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]

    assert len({shard["range"] for shard in shards}) == 4 < len(shards)
    assert all(
        np.fromfile(folder / f"{shard['shard']}.idx", "<u8")[-2] < 1000
        for shard in shards
    )
    memmaps = [
        np.memmap(folder / f"{shard['shard']}.bin", "<u2", mode="r") for shard in shards
    ]
    assert np.concatenate(memmaps).tolist() == [
        token for ids in expected for token in ids
    ]
    expected_starts = np.cumsum([0, *map(len, expected)])[:-1].tolist()
    offsets = [
        shard["base"] + np.fromfile(folder / f"{shard['shard']}.idx", "<u8")[:-1]
        for shard in shards
    ]
    assert np.concatenate(offsets).tolist() == expected_starts

    rows = collect_sorted_by_id(read_token_files(spark, str(folder)))
    assert [(row["start"], row["ids"]) for row in rows] == list(
        zip(expected_starts, expected, strict=True)
    )


def test_handles_null_and_duplicate_doc_ids_and_32_bit_token_ids(
    spark, tmp_path, tokenizer
):
    docs_df = make_documents_df(
        spark, ["b", "a", "a", None, "c"], ids=[5, 5, 5, None, -1]
    )
    assert (
        write(docs_df, tmp_path / "out", end_id=70_000, docs_per_range=1).first().dtype
        == "<u4"
    )
    rows = collect_sorted_by_id(
        read_token_files(spark, str(tmp_path / "out"), packed=True), "start"
    )
    assert [(row["doc_id"], row["start"]) for row in rows] == [
        (None, 0),
        (-1, 1),
        (5, 3),
        (5, 5),
        (5, 7),
    ]
    assert np.frombuffer(rows[1]["ids"], "<u4").tolist() == [
        *tokenizer.encode("c").ids,
        70_000,
    ]


@pytest.mark.parametrize(
    "special",
    [[], ["\u0301", "\u0307", "\u030c", "\u0338"], ["<|endoftext|>", "<|EndOfText|>"]],
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, special):
    rng = random.Random(0)
    alphabet = [*"  \n\taEIJs'.,!(12ΣİÉ×語", "\u00a0", "\u3000", "'LL", *special]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(3000)]
    ids, offsets = tokenizer_memo(tokenizer.to_str())(make_text_batch(texts))
    actual = [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_handles_empty_input_and_rejects_existing_path_and_missing_manifest(
    spark, tmp_path
):
    assert write(make_documents_df(spark, []), tmp_path / "out").count() == 0
    assert collect_sorted_by_id(read_token_files(spark, str(tmp_path / "out"))) == []
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, ["a"]), tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="no committed manifest"):
        read_token_files(spark, str(tmp_path))
