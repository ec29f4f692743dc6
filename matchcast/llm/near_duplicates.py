"""Near-duplicate clustering: MinHash LSH generates candidates, which are verified against the full shingle sets.

The pairs in a bucket are never enumerated. Instead, its members are compared with selected *hubs* in a star pattern:

1. Documents with identical sets collapse into one node. Each node is compared with one hub, resolving most buckets.
2. Nodes in buckets that still span several components are re-bucketed by an exact prefix filter on their rarest
   cross-component shingles. This prunes most of them, such as documents that only share a passage.
3. Hubs are compared with the other members of those buckets and then removed, until no bucket spans two components.
   Hubs are grouped into blocks (see ``set_blocks``), so a set is shuffled once per block of thousands of hubs rather
   than once per hub.

A pair that shares a MinHash bucket is therefore skipped only if it is already connected or cannot meet the threshold.
The worst case is templated texts that all fall just below the threshold: each is compared with every block of the
others, so the cost is quadratic, divided by the block size.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.components import connected_components
from matchcast.llm.expressions import row_key, sanitize_text
from matchcast.llm.minhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from matchcast.llm.set_blocks import ShingleIndex
from matchcast.llm.tasks import broadcast_if_small, stored, with_arrow_columns
from matchcast.llm.texts import Texts, to_list_array
from matchcast.operators.ranking import top_k_per_group

FIRST_HUBS, HUB_GROWTH = 2, 64
BLOCK_SHINGLES = 1 << 20


@dataclass(frozen=True)
class SimilarityParams:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_bins) ** bands``. With the defaults,
    this false negative rate is 5e-6 at the threshold and 5e-8 at a similarity of 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_bins: int = 4

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match one of ``size`` with at most ``overlap`` shared shingles."""
        return F.floor((100 + self.percent) * overlap / self.percent) - size


def _compute_lsh_buckets(texts: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Return each row's ``key``, the ``size`` and ``digest`` of its shingle set, and its LSH ``buckets``."""

    def compute_buckets(column: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(
            Texts.of(column), similarity.shingle_words
        )
        keys = compute_band_keys(
            compute_minhash_signatures(
                shingles, offsets, similarity.bands * similarity.band_bins
            ),
            similarity.bands,
        )
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        buckets = to_list_array(
            similarity.bands * np.arange(len(offsets)), keys.view(np.int64).ravel()
        )
        return [np.diff(offsets), digests, buckets]

    return with_arrow_columns(
        texts,
        "size long, digest binary, buckets array<bigint>",
        compute_buckets,
        F.col("text"),
    ).drop("text")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, with each bucket's lowest node id as its ``hub``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("members")
    )
    return members.join(
        broadcast_if_small(stored(bucket_stats.filter("members > 1").drop("members"))),
        "bucket",
    )


def _build_shingle_sets(
    texts: DataFrame, wanted: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Materialise ``node``, ``size`` and ``shingles`` for ``wanted`` nodes only, as sets are larger than texts."""

    def compute_sets(column: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(
            Texts.of(column), similarity.shingle_words
        )
        return [np.diff(offsets), to_list_array(offsets, shingles.view(np.int64))]

    selected = texts.join(broadcast_if_small(wanted), "key").drop("key")
    sets = stored(
        with_arrow_columns(
            selected, "size long, shingles array<bigint>", compute_sets, F.col("text")
        ).drop("text")
    )
    return (
        sets
        if sets.count() == wanted.count()
        else stored(sets.dropDuplicates(["node"]))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return the (``node``, ``hub``) pairs whose shingle sets meet the similarity threshold."""
    sets = sets.select("node", "size", "shingles")
    joined = pairs.join(sets, "node").join(
        sets.toDF("hub", "hub_size", "hub_shingles"), "hub"
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    return joined.filter(
        similarity.reached(overlap, F.col("size"), F.col("hub_size"))
    ).select(*pairs.columns)


def _with_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.drop("component").join(broadcast_if_small(labels), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one component, and add the key's ``frequency``."""
    key_stats = df.groupBy(key).agg(
        F.expr("min(component) < max(component) AS spans"),
        F.expr("count(*) AS frequency"),
    )
    return df.join(
        broadcast_if_small(stored(key_stats.filter("spans").drop("spans"))), key
    )


def _keep_cross_component_shingles(
    sets: DataFrame, labels: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Remove shingles that occur in only one component, and sort the rest of each set by ascending frequency.

    Intersections across components are unchanged. Sets with too few shingles left to meet the threshold are dropped.
    """
    shingles = _with_components(sets, labels).selectExpr(
        "node", "size", "component", "explode(shingles) AS shingle"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ].alias("shingles")
    pruned = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("node", "size", "component")
        .agg(rarest_first)
    )
    max_overlap = F.size("shingles").cast("long")
    return pruned.filter(similarity.reached(max_overlap, F.col("size"), max_overlap))


def _build_prefix_filter_buckets(
    sets: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Assign each set to a bucket for every shingle that could be the first it shares with a matching set.

    The suffix starting at that shingle bounds the overlap, and thus the size of a match (``largest_partner``).
    """
    exploded = sets.withColumn("n", F.size("shingles")).selectExpr(
        "*", "posexplode(shingles) AS (place, bucket)"
    )
    max_overlap = (F.col("n") - F.col("place")).cast("long")
    max_match_size = similarity.largest_partner(max_overlap, F.col("size")).alias(
        "largest_partner"
    )
    prefixes = exploded.filter(
        similarity.reached(max_overlap, F.col("size"), max_overlap)
    )
    return prefixes.select("node", "bucket", "component", "size", max_match_size)


def _assign_hubs(members: DataFrame, sample_size: int) -> DataFrame:
    """Keep the members that may still find a match in their bucket, and add an ``is_hub`` flag.

    A bucket's hubs are the member with the highest ``largest_partner - size`` and about ``sample_size`` members from
    outside its largest component. The bucket is resolved once every member outside that component has been a hub.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("widest"),
        F.max(
            F.struct((F.col("largest_partner") - F.col("size")).alias("room"), "node")
        ).alias("best"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("members", "component"))["component"].alias("main"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("smallest").alias("smallest"),
        F.max("widest").alias("widest"),
        F.max("best").alias("best"),
    )
    is_sampled = (
        F.pmod(F.xxhash64("node", F.lit(sample_size)), "outsiders") < sample_size
    )
    is_hub = (F.col("node") == F.col("best.node")) | (
        (F.col("component") != F.col("main")) & is_sampled
    )
    unresolved = members.join(
        broadcast_if_small(stored(bucket_stats.filter("outsiders > 0"))), "bucket"
    )
    candidates = unresolved.filter(
        "size <= widest AND largest_partner >= greatest(smallest, size - best.room)"
    )
    return candidates.select(*members.columns, is_hub.alias("is_hub"))


def _find_hub_links(
    members: DataFrame, sets: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return edges between components that connect each hub to all of its matches in its buckets.

    Each task compares one block of hubs with one partition (``share``) of the members that probe that block. Both
    sides hold about ``BLOCK_SHINGLES`` shingles.
    """
    sets, hubs, total_size = (
        sets.select("node", "size", "shingles"),
        members.filter("is_hub"),
        F.sum("size").alias("weight"),
    )
    hub_nodes = stored(hubs.select("node", "component", "size").distinct())
    block = F.pmod(
        F.xxhash64("node"),
        F.lit((hub_nodes.agg(total_size).first().weight or 0) // BLOCK_SHINGLES + 1),
    )
    agg_exprs = (
        "min(size) AS smallest",
        "max(largest_partner) AS widest",
        "min(component) AS low",
        "max(component) AS high",
    )
    block_stats = stored(
        hubs.groupBy("bucket", block.alias("block")).agg(*map(F.expr, agg_exprs))
    )
    can_match = "size <= widest AND smallest <= largest_partner AND (component != low OR component != high)"
    candidates = members.join(broadcast_if_small(block_stats), "bucket").filter(
        can_match
    )
    probes = stored(candidates.select("node", "component", "size", "block").distinct())

    partition_counts = (
        probes.groupBy("block")
        .agg(total_size)
        .selectExpr("block", f"weight div {BLOCK_SHINGLES} + 1 AS shares")
    )
    partition_counts = broadcast_if_small(stored(partition_counts))
    probe_side = probes.join(partition_counts, "block").withColumn(
        "share", F.pmod(F.hash("node"), "shares")
    )
    hub_side = hub_nodes.withColumn("block", block).join(partition_counts, "block")
    sides = probe_side, hub_side.withColumn(
        "share", F.expr("explode(sequence(0L, shares - 1))")
    )
    with_sets = (side.drop("size").join(sets, "node") for side in sides)
    probe_side, hub_side = (
        side.toDF(*side.columns).groupBy("block", "share") for side in with_sets
    )

    def find_edges(probe_table: pa.Table, hub_table: pa.Table) -> pa.Table:
        return ShingleIndex(hub_table).links(probe_table, similarity.reached)

    return probe_side.cogroup(hub_side).applyInArrow(
        find_edges, "component long, hub_component long"
    )


def _merge_components_in_buckets(
    members: DataFrame, sets: DataFrame, labels: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Merge the components in ``labels`` until no bucket contains a matching pair from different components."""
    unresolved = stored(
        _filter_cross_component_keys(_with_components(members, labels), "bucket")
        .select("node")
        .distinct()
    )
    if unresolved.isEmpty():
        return labels
    sets = stored(
        _keep_cross_component_shingles(
            sets.join(broadcast_if_small(unresolved), "node"), labels, similarity
        )
    )
    members = _build_prefix_filter_buckets(sets, similarity)
    for iteration in count():
        members = stored(_assign_hubs(members, FIRST_HUBS * HUB_GROWTH**iteration))
        if members.isEmpty():
            break
        edges = stored(_find_hub_links(members, sets, similarity))
        members = members.filter("NOT is_hub").drop("is_hub")
        if not edges.isEmpty():
            labels = connected_components(labels.union(edges))
            members = _with_components(members, labels)
    return labels


def _cluster_texts(texts: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Return each row's ``key``, the ``size`` of its shingle set, and ``first``, the lowest key in its component."""
    rows = stored(_compute_lsh_buckets(texts, similarity))
    by_digest = rows.filter("size > 0 AND key.id IS NOT NULL").groupBy("digest")
    nodes = by_digest.agg(
        F.min("key").alias("key"), F.first("buckets").alias("buckets")
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()))

    members = stored(_find_shared_buckets(nodes))
    sets = _build_shingle_sets(
        texts,
        stored(nodes.join(members, "node", "left_semi").select("key", "node")),
        similarity,
    )
    hub_pairs = (
        members.filter("node != hub")
        .groupBy("node")
        .agg(F.mode("hub", deterministic=True).alias("hub"))
    )
    labels = connected_components(_verify_candidate_pairs(hub_pairs, sets, similarity))
    labels = _merge_components_in_buckets(members.drop("hub"), sets, labels, similarity)

    labelled = _with_components(nodes.drop("buckets"), labels)
    min_keys = labelled.groupBy("component").agg(
        F.min("key").alias("lowest"), F.count("*").alias("nodes")
    )
    with_min_key = labelled.join(
        broadcast_if_small(stored(min_keys.filter("nodes > 1"))), "component", "left"
    )
    canonical_keys = with_min_key.select(
        "digest", F.coalesce("lowest", "key").alias("first")
    )
    clustered = rows.filter("size > 0 AND key.id IS NOT NULL").join(
        canonical_keys, "digest"
    )
    unclustered = rows.filter("size = 0 OR key.id IS NULL").withColumn(
        "first", F.col("key")
    )
    return clustered.unionByName(unclustered).select("key", "size", "first")


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        row_key(id_col, text_col).alias("key"), sanitize_text(text_col).alias("text")
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityParams = SimilarityParams(),
) -> DataFrame:
    """Return each input row's id, ``n_shingles``, ``component_id`` (the lowest id in its component) and ``kept``.

    Words are split on ASCII whitespace, with A to Z lowercased, and shingles are compared by their 64-bit hashes.
    Rows with a null id or no words (including null text) match nothing and are kept. Rows that share an id are each
    clustered by their own text; ``kept`` is true when the id equals ``component_id``. Other columns are ignored.
    """
    return _cluster_texts(
        _select_keyed_texts(docs, id_col, text_col), similarity
    ).select(
        F.col("key.id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
        F.col("key.id").eqNullSafe(F.col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityParams = SimilarityParams(),
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the lowest id, with all its columns.

    Rows with the same id and text are deduplicated to one.
    """
    key_counts = (
        _cluster_texts(_select_keyed_texts(docs, id_col, text_col), similarity)
        .groupBy("key", "first")
        .count()
    )
    duplicate_keys = stored(
        key_counts.selectExpr("key", "key = first AS stays", "count").filter(
            "NOT stays OR count > 1"
        )
    )
    rows = docs.select(
        row_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )
    result = rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    repeated_keys = duplicate_keys.filter("stays")
    if not repeated_keys.isEmpty():
        repeated_rows = rows.join(broadcast_if_small(repeated_keys), "key", "left_semi")
        deduplicated = top_k_per_group(
            repeated_rows, ["key"], [F.xxhash64(F.col("row").cast("string"))], 1, "copy"
        )
        result = result.union(deduplicated.drop("copy"))
    return result.select("row.*")
