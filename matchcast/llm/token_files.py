"""Read and write token ids as flat binary files that a training loop can memory-map.

Each shard consists of three files. ``.bin`` holds the concatenated token ids of its documents as little-endian unsigned
integers: 16-bit if the vocabulary fits, otherwise 32-bit. ``.idx`` holds unsigned 64-bit token offsets into ``.bin``,
one per document plus the end offset. ``.keys`` is an Arrow file of document ids. The manifest records each shard's
``base``, the total number of tokens in all preceding shards.
"""

from collections.abc import Iterator
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchcast.llm.expressions import row_key, sanitize_text
from matchcast.llm.fragments import tokenizer_memo
from matchcast.llm.shards import (
    MAX_RANGES,
    KeyRanges,
    ShardFolder,
    commit_manifest,
    read_array,
    read_shards,
    write_shards,
)
from matchcast.llm.tasks import (
    SLICE_BYTES,
    WorkerSingleton,
    to_record_batch,
    iter_row_slices,
    stored,
)
from matchcast.llm.texts import Texts, sizes_to_offsets, to_list_array
from matchcast.runtime import collect_bounded, create_small_df

# Larger batches have a lower proportion of distinct words to encode.
ENCODE_BATCH_BYTES = 8 * SLICE_BYTES
MANIFEST_ENTRY_SCHEMA = "range int, sequence int, shard string, dtype string, n_docs long, n_tokens long, base long"


class _ShardChunk(NamedTuple):
    """Consecutive documents that belong to the same shard."""

    shard: int
    keys: list[int | None]
    ids: np.ndarray
    sizes: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str | Path,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_words: bool = False,
    docs_per_range: int = 16_384,
    tokens_per_shard: int = 1 << 28,
) -> DataFrame:
    """Encode each text, append ``end_id``, and write the token ids in ascending order of the integer ``id_col``.

    Returns the manifest. A new shard starts about every ``tokens_per_shard`` tokens, always at a document boundary.
    ``by_words`` is much faster but is only valid for some tokenizers; see ``fragments.tokenizer_memo``.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, rows with equal ids are ordered by text
    hash, and duplicate rows are preserved. Empty input produces an empty manifest. Other columns are ignored.
    ``path`` must not exist.
    """
    tokenizer_config = Path(tokenizer_json).read_text(encoding="utf-8")
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_config).get_vocab().values())
        < 2**16
        else "<u4"
    )
    encoder = WorkerSingleton(
        docs.sparkSession, tokenizer_memo, tokenizer_config, by_words
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_ShardChunk]:
        total_tokens = 0
        for batch in batches:
            for rows in iter_row_slices(batch["text"], ENCODE_BATCH_BYTES):
                ids, offsets = encoder.get()(Texts.of(batch["text"][rows]))
                ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                keys = batch["key"].field("id")[rows].to_pylist()
                shards, chunk_starts = np.unique(
                    (total_tokens + offsets[:-1]) // tokens_per_shard, return_index=True
                )
                for shard, start, stop in zip(
                    shards, chunk_starts, [*chunk_starts[1:], len(keys)], strict=True
                ):
                    doc_offsets = offsets[start : stop + 1]
                    yield _ShardChunk(
                        shard,
                        keys[start:stop],
                        ids[doc_offsets[0] : doc_offsets[-1]],
                        np.diff(doc_offsets),
                    )
                total_tokens += len(ids)

    def write_range(
        folder: ShardFolder, range_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        base = 0
        for sequence, (_, chunks) in enumerate(
            groupby(encode_batches(batches), lambda chunk: chunk.shard)
        ):
            name = f"tokens-{range_id:05d}-{sequence:05d}"
            offsets = _write_shard(folder, name, chunks)
            counts = {
                "n_docs": len(offsets) - 1,
                "n_tokens": int(offsets[-1]),
                "base": base,
            }
            yield {
                "range": range_id,
                "sequence": sequence,
                "shard": name,
                "dtype": dtype,
                **counts,
            }
            base += counts["n_tokens"]

    keyed_df = docs.select(
        row_key(id_col, text_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    sorted_df = KeyRanges.of(keyed_df, F.col("key"), docs_per_range).sort(
        keyed_df, F.col("key")
    )
    return commit_manifest(
        _with_global_offsets(
            stored(write_shards(sorted_df, path, write_range, MANIFEST_ENTRY_SCHEMA))
        ),
        path,
    )


def _write_shard(
    folder: ShardFolder, name: str, chunks: Iterator[_ShardChunk]
) -> np.ndarray:
    """Write a shard's ``.bin``, ``.idx`` and ``.keys`` files, and return its token offsets."""
    all_keys, all_sizes = [], []
    with folder.create(f"{name}.bin") as file:
        for chunk in chunks:
            file.write(chunk.ids.tobytes())
            all_keys.append(pa.array(chunk.keys, pa.int64()))
            all_sizes.append(chunk.sizes)
    offsets = sizes_to_offsets(np.concatenate(all_sizes))
    with folder.create(f"{name}.idx") as file:
        file.write(offsets.astype("<u8").tobytes())
    table = pa.table({"doc_id": pa.concat_arrays(all_keys)})
    with (
        folder.create(f"{name}.keys") as file,
        pa.ipc.new_file(file, table.schema) as writer,
    ):
        writer.write_table(table)
    return offsets


def _with_global_offsets(manifest_df: DataFrame) -> DataFrame:
    """Convert ``base`` from a range-local to a global offset by adding the prefix sum of per-range token totals."""
    totals = sorted(
        collect_bounded(
            manifest_df.groupBy("range").agg(F.sum("n_tokens")), MAX_RANGES, "ranges"
        )
    )
    bases = zip(
        (range_id for range_id, _ in totals),
        sizes_to_offsets([total for _, total in totals]).tolist(),
        strict=False,
    )
    shifts_df = F.broadcast(
        create_small_df(manifest_df.sparkSession, bases, "range int, shift long")
    )
    return (
        manifest_df.join(shifts_df, "range")
        .withColumn("base", F.col("base") + F.col("shift"))
        .drop("shift")
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or with ``packed`` a binary value of little-endian unsigned 32-bit integers. Reading fails if
    a shard's size does not match the manifest.
    """

    def read_shard(
        folder: ShardFolder, entry: dict, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        name, dtype = entry["shard"], entry["dtype"]
        with (
            folder.open(f"{name}.keys") as keys_file,
            folder.open(f"{name}.idx") as index_file,
            folder.open(f"{name}.bin") as data_file,
        ):
            if data_file.size() != entry["n_tokens"] * np.dtype(dtype).itemsize:
                raise ValueError(
                    f"{name}.bin does not have the size that the manifest records"
                )
            doc_ids = pa.ipc.open_file(keys_file).get_batch(0)["doc_id"]
            offsets = read_array(index_file, "<u8", 0, entry["n_docs"] + 1).astype(
                np.int64
            )
            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1)
            ).tolist()
            for start, stop in zip(
                batch_starts, [*batch_starts[1:], entry["n_docs"]], strict=True
            ):
                local_offsets = offsets[start : stop + 1] - offsets[start]
                ids = read_array(
                    data_file, dtype, int(offsets[start]), int(local_offsets[-1])
                ).astype("<u4")
                column = (
                    Texts(ids.view(np.uint8), 4 * local_offsets).to_arrow()
                    if packed
                    else to_list_array(local_offsets, ids)
                )
                global_offsets = entry["base"] + offsets[start:stop]
                yield to_record_batch(
                    [
                        doc_ids[start:stop],
                        global_offsets,
                        np.diff(local_offsets),
                        column,
                    ],
                    schema,
                )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return read_shards(spark, path, read_shard, schema)
