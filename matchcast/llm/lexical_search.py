"""Exact BM25 search over an index of K2-treaps.

Each task indexes the documents it reads into *shards* of bounded size. A shard is a sparse term-document matrix whose
entries are impact scores. Texts and postings are never shuffled, so frequent terms and duplicate documents cannot skew
a task. A search streams batches of queries against each shard and merges only the top-k documents per query and shard.

Terms are runs of digits, letters and non-ASCII characters, with A to Z lowercased. They are compared as strings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchcast.llm.expressions import extract_terms, sanitize_text
from matchcast.llm.k2_treap import K2Treap
from matchcast.llm.shards import SideTable, write_side_table
from matchcast.llm.tasks import (
    SLICE_BYTES,
    limit_batch_bytes,
    to_record_batch,
    release_memory,
    iter_row_slices,
    stored,
)
from matchcast.llm.texts import TERM_DELIMITER_MASK, Texts, factorize
from matchcast.operators.lookups import aggregate_as_lookup
from matchcast.operators.ranking import top_k_per_group
from matchcast.runtime import make_unique_path

SHARD_BYTES = 16 << 20
QUERIES_PER_BLOCK = 512
# Each shard is a single large value, so Parquet must check the row group size after every row.
_INDEX_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Bm25Params:
    """Fixed-point BM25 parameters, so that tied scores are exactly equal: ``k1`` in tenths, ``b`` in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 90

    def dampings(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length normalisation term for the impact denominator, in thousandths."""
        relative_lengths = (
            self.b_percent * n_documents * doc_lengths.astype(object) // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    @staticmethod
    def impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, in millionths."""
        return 1_000_000_000 * term_freqs // (1_000 * term_freqs + length_norms)

    @staticmethod
    def term_weight(doc_freq: Column, n_documents: int) -> Column:
        """Return the inverse document frequency, in thousandths."""
        return F.floor(1_000 * F.ln((2 * n_documents + 2) / (2 * doc_freq + 1)))


class _Postings(NamedTuple):
    """Postings in COO format: term ``terms[rows[i]]`` has impact ``impacts[i]`` in document ``ids[columns[i]]``."""

    ids: pa.Array
    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    impacts: np.ndarray


def _compute_corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one term, and the total number of term occurrences."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            batch_texts = Texts.of(batch["text"])
            is_delimiter = TERM_DELIMITER_MASK.take(batch_texts.data)
            after_boundary = np.concatenate([[True], is_delimiter])
            after_boundary[batch_texts.bounds] = True
            lengths = np.diff(
                np.searchsorted(
                    np.flatnonzero(after_boundary[:-1] & ~is_delimiter),
                    batch_texts.bounds,
                )
            )
            yield pa.record_batch(
                {
                    "n_documents": [int(np.count_nonzero(lengths))],
                    "n_terms": [int(lengths.sum())],
                }
            )

    counts = texts.select("text").mapInArrow(
        count_terms, "n_documents long, n_terms long"
    )
    return tuple(
        counts.selectExpr(
            "coalesce(sum(n_documents), 0)", "coalesce(sum(n_terms), 0)"
        ).first()
    )


def _build_shard(chunks: list[_Postings], schema: pa.Schema) -> pa.RecordBatch:
    """Merge chunks of postings into one shard. Columns are sorted by document id, which breaks ties. Rows are sorted
    by descending document frequency, so that traversals for rare terms hit sparse cells and terminate early.
    """
    ids = pa.concat_arrays([chunk.ids for chunk in chunks])
    codes, terms = factorize(pa.concat_arrays([chunk.terms for chunk in chunks]))
    id_order = pc.array_sort_indices(ids).to_numpy()
    row_maps = np.split(
        codes.astype(np.int32), np.cumsum([len(chunk.terms) for chunk in chunks])
    )
    column_maps = np.split(
        np.argsort(id_order).astype(np.int32),
        np.cumsum([len(chunk.ids) for chunk in chunks]),
    )
    rows = np.concatenate(
        [mapping[chunk.rows] for chunk, mapping in zip(chunks, row_maps, strict=False)]
    )
    columns = np.concatenate(
        [
            mapping[chunk.columns]
            for chunk, mapping in zip(chunks, column_maps, strict=False)
        ]
    )
    impacts = np.concatenate([chunk.impacts for chunk in chunks])

    doc_freqs = np.bincount(rows)
    freq_order = np.argsort(-doc_freqs, kind="stable")
    treap = K2Treap.build(
        np.argsort(freq_order).astype(np.int32)[rows], columns, impacts
    )
    list_values = (
        ids.take(id_order),
        terms.take(freq_order).cast(pa.string()),
        pa.array(doc_freqs[freq_order]),
    )
    arrays = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in list_values
    ]
    return to_record_batch(
        [[np.count_nonzero(np.bincount(columns))], *arrays, [treap.to_bytes()]], schema
    )


def build_index(
    docs: DataFrame,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    bm25: Bm25Params = Bm25Params(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build a full-text index in two scans and write it as a Parquet table with one row per shard.

    ``path`` must be a new directory and defaults to one under the shared directory. A shard covers about
    ``shard_bytes`` of text, or a single longer text; shard size does not affect results. Texts are not truncated.
    Null and empty texts have no terms and do not count as documents. Every other row is a document, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark, n_slices=3)
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    n_documents, n_terms = _compute_corpus_size(texts)
    ids_ddl = f"ids array<{texts.schema['id'].dataType.simpleString()}>"
    spark_schema = StructType.fromDDL(
        f"n_documents long, {ids_ddl}, terms array<string>, frequencies array<int>, treap binary"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def build_postings(batch: pa.RecordBatch) -> _Postings | None:
        words = Texts.of(batch["text"]).lowered().words(TERM_DELIMITER_MASK)
        if not len(words.codes):
            return None
        doc_term_keys, term_freqs = np.unique(
            words.rows << 32 | words.codes, return_counts=True
        )
        rows = (doc_term_keys & 0xFFFFFFFF).astype(np.int32)
        columns = (doc_term_keys >> 32).astype(np.int32)
        impacts = bm25.impacts(
            term_freqs,
            bm25.dampings(np.diff(words.bounds), n_documents, n_terms)[columns],
        )
        # Copy the ids; a view would keep the whole batch of texts in memory.
        return _Postings(
            pa.concat_arrays([batch["id"]]),
            words.distinct,
            rows,
            columns,
            impacts.astype(np.int32),
        )

    def build_shards(batches: Batches) -> Batches:
        chunks, buffered_bytes = [], 0
        for batch in batches:
            for row_slice in iter_row_slices(
                batch["text"], min(SLICE_BYTES, shard_bytes)
            ):
                if chunk := build_postings(batch[row_slice]):
                    chunks = [*chunks, chunk]
                    buffered_bytes = buffered_bytes + batch[row_slice].nbytes
                if buffered_bytes >= shard_bytes:
                    yield _build_shard(chunks, arrow_schema)
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield _build_shard(chunks, arrow_schema)
        release_memory()

    path = path or make_unique_path(spark, "index")
    texts.mapInArrow(build_shards, spark_schema).write.options(
        **_INDEX_WRITE_OPTIONS
    ).parquet(path)
    return spark.read.schema(spark_schema).parquet(path)


def _compute_query_term_weights(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return each ``query`` with its ``terms`` that occur in the corpus, weighted by IDF across all shards."""
    (n_documents,) = index.selectExpr("coalesce(sum(n_documents), 0)").first()
    query_terms = stored(
        queries.select(
            "query", F.explode(extract_terms(F.col("text"))).alias("term")
        ).distinct()
    )
    doc_freqs = index.selectExpr(
        "inline(arrays_zip(terms, frequencies)) AS (term, frequency)"
    )
    idf = Bm25Params.term_weight(F.sum("frequency"), n_documents).alias("weight")
    weights = aggregate_as_lookup(
        doc_freqs.join(query_terms, "term", "left_semi"), ["term"], idf
    ).where("weight > 0")
    return (
        query_terms.join(weights, "term")
        .groupBy("query")
        .agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    )


def _search_shard(
    shard: pa.RecordBatch, queries: SideTable, k: int, schema: pa.Schema
) -> Batches:
    treap = K2Treap.from_bytes(shard["treap"][0].as_buffer())
    for batch in queries.batches(QUERIES_PER_BLOCK):
        terms, weights = batch["terms"].flatten().flatten()
        rows = (
            pc.index_in(terms, shard["terms"].flatten())
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        splits = np.cumsum(batch["terms"].value_lengths().to_numpy())[:-1]
        hits = [
            treap.best_columns(
                term_rows[term_rows >= 0], term_weights[term_rows >= 0], k
            )
            for term_rows, term_weights in zip(
                np.split(rows, splits),
                np.split(weights.to_numpy(), splits),
                strict=True,
            )
        ]
        query_indices = np.repeat(
            np.arange(len(batch)), [len(columns) for columns, _ in hits]
        )
        columns, scores = map(np.concatenate, zip(*hits, strict=True))
        yield to_record_batch(
            [
                batch["query"].take(query_indices),
                shard["ids"].flatten().take(columns),
                scores,
            ],
            schema,
        )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each query's id with the ``rank``, ``doc_id`` and ``score`` of its top ``k`` documents scoring above 0.

    Query terms are deduplicated. Ties are broken by ascending document id, nulls last. Rows that share an id, including
    null, form one query with the union of their terms, so duplicate rows have no effect. A query with no indexed terms,
    such as a null or empty text, returns no rows, as does any query on an empty index. Tasks read the queries from the
    shared directory, so their number and length are not limited. Other columns are ignored.
    """
    limit_batch_bytes(index.sparkSession, n_slices=3)
    texts = queries.select(
        F.col(id_col).alias("query"), sanitize_text(text_col).alias("text")
    )
    query_table = write_side_table(_compute_query_term_weights(index, texts))
    id_types = texts.schema["query"].dataType, index.schema["ids"].dataType.elementType
    spark_schema = (
        StructType()
        .add("query", id_types[0])
        .add("doc_id", id_types[1])
        .add("score", "long")
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def search_shards(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                yield from _search_shard(
                    batch[row : row + 1], query_table, k, arrow_schema
                )
        release_memory()

    candidates = index.select("ids", "terms", "treap").mapInArrow(
        search_shards, spark_schema
    )
    ranked = top_k_per_group(
        candidates, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank"
    )
    return ranked.select(F.col("query").alias(id_col), "rank", "doc_id", "score")
