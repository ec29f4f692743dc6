"""Exact substring deduplication: removes long byte sequences that occur more than once in a corpus.

A suffix array of the whole corpus would not fit on one machine, so suffixes are partitioned by anchor (see
``stretches``):

1. A single scan computes the anchor and digest of every chunk. A chunk with a unique anchor cannot contain a repeat.
2. Identical chunks are deduplicated to one *variant*, whose data is fetched along with its copy count.
3. Variants with the same anchor go into one suffix array, and spans are derived from its longest common prefixes.
4. An anchor with more than ``VARIANTS_PER_ANCHOR`` variants is split by processing them recursively as separate texts
   with longer anchors. An anchor as long as the window has a single variant, so the recursion ends after a few levels.

Counts are pre-aggregated before every shuffle, hot keys are salted, and texts without repeats are not shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchcast.llm.expressions import (
    SPANS_TYPE,
    merge_spans,
    row_key,
    span,
    sanitize_text,
    remove_byte_spans,
)
from matchcast.llm.key_filter import KeyFilter
from matchcast.llm.stretches import (
    Window,
    split_into_chunks,
    find_repeated_spans,
    word_symbols,
)
from matchcast.llm.tasks import (
    limit_batch_bytes,
    to_record_batch,
    release_memory,
    iter_row_slices,
    stored,
)
from matchcast.llm.texts import Texts
from matchcast.operators.lookups import skew_safe_left_join
from matchcast.operators.ranking import top_k_per_group

VARIANTS_PER_ANCHOR = 256
ANCHOR_WORDS = 10

VARIANT_KEY = ["anchor", "digest"]
Batches = Iterator[pa.RecordBatch]
# Converts a ``data`` column to the symbols (bytes or word hashes) that window lengths are measured in.
Reader = Callable[[pa.Array], Texts]


def _map_arrow_slices(
    df: DataFrame, columns: str, func: Callable[[Batches], Iterator[list]]
) -> DataFrame:
    """Apply ``func`` to batches sliced by the size of ``data``. It must yield lists of output columns."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def map_partition(batches: Batches) -> Batches:
        for arrays in func(
            batch[rows] for batch in batches for rows in iter_row_slices(batch["data"])
        ):
            yield to_record_batch(arrays, schema)
        release_memory()

    return df.mapInArrow(map_partition, columns)


def _find_shared_chunks(texts: DataFrame, window: Window, reader: Reader) -> DataFrame:
    """Return the chunks whose anchor occurs at least twice, plus a few false positives. ``copies`` is capped at 2."""

    def extract_chunks(batches: Batches) -> Iterator[list]:
        for batch in batches:
            fields = split_into_chunks(reader(batch["data"]), window)
            rows = fields.pop("row")
            copies = np.where(
                fields["end"] > fields["start"] + fields["size"],
                2,
                batch["copies"].to_numpy()[rows],
            )
            yield [batch["key"].take(rows), *fields.values(), copies]

    columns = (
        "anchor long, digest long, start int, size int, lead int, end int, copies int"
    )
    chunks = stored(
        _map_arrow_slices(
            texts,
            f"{texts.select('key').schema.toNullable().toDDL()}, {columns}",
            extract_chunks,
        )
    )
    shared_anchors = (
        chunks.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
    )
    return stored(KeyFilter.of(shared_anchors, "anchor").split(chunks)[0])


def _get_chunk_variants(chunks: DataFrame) -> DataFrame:
    """Return one location per distinct chunk with a shared anchor. ``crowded`` flags anchors with too many variants."""
    representative = F.min(F.struct("key", "start", "size", "lead")).alias("one")
    variants = stored(
        chunks.groupBy(VARIANT_KEY).agg(
            F.expr("int(least(sum(copies), 2)) AS copies"), representative
        )
    )
    multi_variant_anchors = stored(
        variants.groupBy("anchor").count().where("count > 1")
    )
    candidates = skew_safe_left_join(variants, multi_variant_anchors, ["anchor"]).where(
        "copies > 1 OR count > 1"
    )
    return candidates.selectExpr(
        *VARIANT_KEY,
        "copies",
        "one.*",
        f"(count > {VARIANTS_PER_ANCHOR}) IS TRUE AS crowded",
    )


def _with_variant_data(
    variants: DataFrame, texts: DataFrame, reader: Reader
) -> DataFrame:
    """Fetch each variant's symbols. Requests are grouped by text, so the join does not copy a text per variant."""
    passthrough_cols = [*VARIANT_KEY, "copies", "lead", "crowded"]
    requests = stored(
        variants.groupBy("key").agg(
            F.collect_list(F.struct(*passthrough_cols, "start", "size")).alias("wanted")
        )
    )

    def extract_variants(batches: Batches) -> Iterator[list]:
        for batch in batches:
            symbols, requested = reader(batch["data"]), batch["wanted"].flatten()
            starts = (
                symbols.bounds[pc.list_parent_indices(batch["wanted"])]
                + requested.field("start").to_numpy()
            )
            ends = starts + requested.field("size").to_numpy()
            variant_data = [
                symbols.data[s].tobytes()
                for s in map(slice, starts.tolist(), ends.tolist())
            ]
            yield [*map(requested.field, passthrough_cols), variant_data]

    source_texts = top_k_per_group(
        KeyFilter.of(requests, "key").split(texts)[0], ["key"], ["copies"], 1, "nth"
    )
    columns = (
        "anchor long, digest long, copies int, lead int, crowded boolean, data binary"
    )
    return _map_arrow_slices(
        source_texts.join(requests, "key").select("data", "wanted"),
        columns,
        extract_variants,
    )


def _by_suffix_array(variants: DataFrame, window: Window) -> DataFrame:
    """Find each variant's span that repeats in its own copies or another variant. Many anchors share a suffix array."""

    def find_spans(batch: pa.RecordBatch) -> list:
        metadata = (batch[name].to_numpy() for name in ("anchor", "lead", "copies"))
        rows, starts, ends = find_repeated_spans(
            window.read(batch["data"]), *metadata, window.length
        )
        return [batch["anchor"].take(rows), batch["digest"].take(rows), starts, ends]

    def process_anchor_groups(batches: Batches) -> Iterator[list]:
        carryover = []
        for batch in batches:
            pending = pa.concat_batches([*carryover, batch])
            anchors = pending["anchor"].to_numpy()
            last_group_start = int(np.searchsorted(anchors, anchors[-1]))
            carryover = [pending[last_group_start:]]
            if last_group_start:
                yield find_spans(pending[:last_group_start])
        yield from map(find_spans, carryover)

    by_anchor = variants.repartition("anchor").sortWithinPartitions("anchor")
    return _map_arrow_slices(
        by_anchor,
        "anchor long, digest long, first int, stop int",
        process_anchor_groups,
    )


def _find_repeated_spans(texts: DataFrame, window: Window, reader: Reader) -> DataFrame:
    """Map ``key, data, copies`` rows to ``key, start, end`` spans that cover exactly the repeated windows."""
    chunks = _find_shared_chunks(texts, window, reader)
    variants = stored(_with_variant_data(_get_chunk_variants(chunks), texts, reader))
    spans = _by_suffix_array(variants.where("NOT crowded"), window)
    skewed_variants = variants.where("crowded")
    if not skewed_variants.isEmpty():
        variant_texts = skewed_variants.select(
            F.struct(*VARIANT_KEY).alias("key"), "data", "copies"
        )
        subspans = _find_repeated_spans(
            variant_texts, window.with_longer_anchor(), window.read
        )
        spans = spans.union(
            subspans.groupBy("key.anchor", "key.digest").agg(
                F.min("start"), F.max("end")
            )
        )
    matched_chunks = skew_safe_left_join(chunks, stored(spans), VARIANT_KEY).where(
        "first IS NOT NULL"
    )
    return matched_chunks.selectExpr(
        "key", "start + first AS start", "end - (size - stop) AS end"
    )


def _total_span_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs at another position in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross a
    document boundary. Adds or replaces ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges) and
    ``kept_bytes``. A span boundary can split a character; use ``make_valid_utf8`` to convert the kept bytes to text.

    A repeated passage can be missed if its words are short or its line wrapping differs. If ``passage_words`` is set,
    the same search also runs on words, split on ASCII whitespace, and ``n_passage_words`` counts the words covered by
    a repeated sequence of that many words.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Each row is a separate document
    regardless of its id, even a null one, so duplicate rows count as repeats. Chunks are considered identical if two
    64-bit hashes match, and words if their 31-bit hashes match.
    """
    limit_batch_bytes(docs.sparkSession)
    key = row_key(id_col, text_col)
    data = sanitize_text(text_col).cast("binary")
    texts = docs.select(key.alias("key"), data.alias("data"), F.lit(1).alias("copies"))

    def find_merged_spans(window: Window, reader: Reader) -> DataFrame:
        merged = merge_spans(F.collect_set(span(F.col("start"), F.col("end"))))
        return (
            _find_repeated_spans(texts, window, reader)
            .groupBy("key")
            .agg(merged.alias("removed_spans"))
        )

    repeats = stored(find_merged_spans(Window.of_bytes(length), Texts.of))
    defaults = {"removed_spans": F.array().cast(SPANS_TYPE)}
    if passage_words:
        word_spans = find_merged_spans(
            Window(passage_words, min(passage_words, ANCHOR_WORDS), np.uint32),
            word_symbols,
        )
        word_counts = word_spans.select(
            "key", _total_span_length("removed_spans").alias("n_passage_words")
        )
        repeats, defaults["n_passage_words"] = stored(
            repeats.join(word_counts, "key", "full")
        ), F.lit(0).cast("long")

    candidates, unaffected = KeyFilter.of(repeats, "key").split(
        docs.select(key.alias("key"), F.struct("*").alias("row"))
    )
    row = F.col("row")
    for name, default in defaults.items():
        row = row.withField(name, F.coalesce(name, default))
    rows = candidates.join(repeats, "key", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    derived_cols = {
        "n_bytes": F.length(data).cast("long"),
        "n_removed": _total_span_length("removed_spans"),
        "kept_bytes": remove_byte_spans(data, F.col("removed_spans")),
    }
    return rows.select(row.alias("row")).select("row.*").withColumns(derived_cols)
