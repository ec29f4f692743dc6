"""Byte-level BPE: encode text as token ids with character offsets, and decode ids losslessly back to bytes."""

import base64
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from matchcast.llm.expressions import sanitize_text
from matchcast.llm.fragments import tokenizer_memo
from matchcast.llm.tasks import WorkerSingleton, with_arrow_columns
from matchcast.llm.texts import (
    Texts,
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
)

# Pre-tokenisation regex used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Kept small: encoding runs last in a pipeline, when executor heaps peak and leave Python workers little memory.
WORD_CACHE_BYTES = 24 << 20


def build_byte_to_char_table() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(b) if 0x20 < b < 0x7F or (b > 0xA0 and b != 0xAD) else next(substitutes)
        for b in range(256)
    ]


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level vocabulary without special tokens, serialised in the ``tokenizers`` JSON format."""

    definition: str
    by_words: bool

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a file with one base64 token and its rank per line. Only the driver needs access to the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Build from token ranks. Pairs merge at their concatenation's rank; in-vocabulary matches are never split."""
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        byte_to_char = build_byte_to_char_table()
        to_str = {
            token: token.decode("latin-1").translate(byte_to_char) for token in ranks
        }
        merges = [
            (to_str[token[:i]], to_str[token[i:]])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        tokenizer = Tokenizer(
            models.BPE(
                {to_str[token]: ranks[token] for token in ranks},
                merges,
                ignore_merges=True,
            )
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str(), by_words=pattern == SPLIT_PATTERN)


def _build_token_bytes(definition: str) -> Texts:
    """Build the id-to-bytes lookup by inverting the byte table. Unused ids and a trailing sentinel map to U+FFFD."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    char_to_byte = {
        ord(character): byte
        for byte, character in enumerate(build_byte_to_char_table())
    }
    token_bytes = ["\ufffd".encode()] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
    return Texts.of(pa.array(token_bytes, pa.large_binary()))


def _compute_char_offsets(
    texts: Texts, token_sizes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the byte sizes of the tokens that make up ``texts`` to start and end character offsets per text."""
    char_counts = texts.characters_before()
    byte_offsets = sizes_to_offsets(token_sizes)
    text_starts = char_counts[texts.bounds][offsets_to_segment_ids(bounds)]
    return (
        char_counts[byte_offsets[:-1] + 1] - 1 - text_starts,
        char_counts[byte_offsets[1:]] - text_starts,
    )


def encode(
    docs: DataFrame, bpe: ByteBpe, text_col: str = "text", offsets: bool = True
) -> DataFrame:
    """Add token ``ids`` and, if ``offsets`` is set, each token's ``starts`` and exclusive ``ends`` in code points.

    A character split across tokens is included in the offsets of each of them. Null or empty text yields no tokens.
    Rows are encoded independently, without truncation or deduplication. Input columns that share a name with an
    output column are overwritten.
    """
    tokenizer = WorkerSingleton(
        docs.sparkSession,
        tokenizer_memo,
        bpe.definition,
        bpe.by_words,
        WORD_CACHE_BYTES,
    )
    token_bytes = WorkerSingleton(docs.sparkSession, _build_token_bytes, bpe.definition)
    names = ["ids", "starts", "ends"] if offsets else ["ids"]

    def encode_batch(column: pa.Array) -> list[pa.Array]:
        texts = Texts.of(column)
        ids, bounds = tokenizer.get()(texts)
        char_offsets = (
            _compute_char_offsets(texts, np.diff(token_bytes.get().bounds)[ids], bounds)
            if offsets
            else ()
        )
        return [
            to_list_array(bounds, values.astype(np.int32, copy=False))
            for values in (ids, *char_offsets)
        ]

    return with_arrow_columns(
        docs,
        ", ".join(f"{name} array<int>" for name in names),
        encode_batch,
        sanitize_text(text_col),
    )


def _decode_to_bytes(
    token_bytes: Texts, ids: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Decode each list of token ids to its concatenated bytes."""
    unknown_id = len(token_bytes) - 1
    decoded = Texts.of(
        token_bytes.to_arrow().take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
    )
    return Texts(decoded.data, decoded.bounds[bounds]).to_arrow()


def decode(encoded_df: DataFrame, bpe: ByteBpe, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded_bytes``, the concatenated token bytes, and ``decoded``, the same bytes as a string.

    Characters split across tokens are reassembled. If the ids start or end mid-character, ``decoded`` contains U+FFFD
    while ``decoded_bytes`` keeps the partial bytes, so consecutive chunks can still be concatenated. A null list
    decodes as empty, and a null or unknown id as U+FFFD.
    """
    token_bytes = WorkerSingleton(
        encoded_df.sparkSession, _build_token_bytes, bpe.definition
    )

    def decode_batch(column: pa.Array) -> list[pa.Array]:
        bounds = sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return [
            _decode_to_bytes(
                token_bytes.get(), column.flatten().fill_null(-1).to_numpy(), bounds
            )
        ]

    decoded_df = with_arrow_columns(
        encoded_df, "decoded_bytes binary", decode_batch, F.col(ids_col)
    )
    return decoded_df.withColumn("decoded", sanitize_text("decoded_bytes"))


def encode_and_decode(
    docs: DataFrame, bpe: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` as in ``encode``, plus their ``decoded_bytes``, using one Python worker per task instead of two."""
    tokenizer = WorkerSingleton(
        docs.sparkSession,
        tokenizer_memo,
        bpe.definition,
        bpe.by_words,
        WORD_CACHE_BYTES,
    )
    token_bytes = WorkerSingleton(docs.sparkSession, _build_token_bytes, bpe.definition)

    def round_trip_batch(column: pa.Array) -> list[pa.Array]:
        ids, bounds = tokenizer.get()(Texts.of(column))
        return [
            to_list_array(bounds, ids),
            _decode_to_bytes(token_bytes.get(), ids, bounds),
        ]

    return with_arrow_columns(
        docs,
        "ids array<int>, decoded_bytes binary",
        round_trip_batch,
        sanitize_text(text_col),
    )
