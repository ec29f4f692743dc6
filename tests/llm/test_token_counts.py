import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from matchcast.llm.queries import PIECE_VOCABULARY_FILE
from matchcast.llm.tasks import resolve_tokenizer_path
from matchcast.llm.token_counts import UnigramVocabulary, ViterbiCounter, count_tokens
from tests.llm.corpus import (
    make_edge_case_texts,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY_FILE)
    )


def build_unigram_tokenizer(vocabulary):
    reserved_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    return Tokenizer(
        models.Unigram(
            [*reserved_tokens, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
        )
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_tie_breaking_and_unknown_characters_match_reference_tokenizer(byte_fallback):
    rng = random.Random(1)
    for _ in range(60):
        # Use few distinct scores so ties are common. 'é' is never a standalone piece.
        pieces = [
            "".join(rng.choices("aab▁.é", k=rng.randint(1, 4)))
            for _ in range(rng.randint(3, 30))
        ]
        scores = {
            piece: -float(rng.randint(1, 3)) for piece in ["a", *pieces] if piece != "é"
        }
        vocabulary = UnigramVocabulary(scores, byte_fallback)
        texts = [
            "".join(rng.choices("aaab▁.é語", k=rng.randrange(30))) for _ in range(60)
        ]
        expected = [
            len(encoding.ids)
            for encoding in map(build_unigram_tokenizer(vocabulary).encode, texts)
        ]
        assert ViterbiCounter(vocabulary)(pa.array(texts)).tolist() == expected


def test_document_token_counts_match_unigram_tokenizer(spark, vocabulary):
    texts = make_edge_case_texts()
    rows = collect_sorted_by_id(
        count_tokens(
            with_conflicting_columns(make_documents_df(spark, texts), "n_tokens"),
            vocabulary,
        )
    )
    normaliser = SentencePieceProcessor(model_proto=vocabulary.normaliser)
    tokenizer = build_unigram_tokenizer(vocabulary)
    expected = [
        len(tokenizer.encode(normaliser.normalize(text or "")).ids) for text in texts
    ]
    assert [row["n_tokens"] for row in rows] == expected
    assert [row["n_tokens"] for row in rows[:2]] == [0, 0]


def test_token_counts_match_sentencepiece_in_unigram_mode(vocabulary):
    # Protobuf keeps the last value of a field, so appending these bytes sets the trainer's model type to unigram.
    unigram_processor = SentencePieceProcessor(
        model_proto=vocabulary.normaliser + b"\x12\x02\x18\x01"
    )
    texts = [
        "Unbelievably straightforward tokenisation.",
        "Größenwahn, señor!",
        "line\nbreak𓀀",
    ]
    assert ViterbiCounter(vocabulary)(pa.array(texts)).tolist() == [
        len(unigram_processor.encode(text)) for text in texts
    ]


def test_empty_input_returns_no_rows_and_empty_vocabulary_raises(spark, vocabulary):
    assert (
        collect_sorted_by_id(count_tokens(make_documents_df(spark, []), vocabulary))
        == []
    )
    with pytest.raises(ValueError, match="no pieces"):
        count_tokens(make_documents_df(spark, []), UnigramVocabulary({}))
