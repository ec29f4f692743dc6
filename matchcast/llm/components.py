"""Connected components using union-find within each task, and large-star and small-star steps (Kiveris et al., 2014)
across tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tasks import stored
from matchcast.operators.lookups import aggregate_as_lookup

EDGES_PER_TASK = 250_000


def _compute_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find and return an edge from each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "component": nodes[root[is_child]]}
    )


def _contract_edges(edges: DataFrame, flush_threshold: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > flush_threshold:
                yield _compute_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _compute_star_edges(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, "node long, component long")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_as_lookup(edges, ["node"], F.min("component").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_df = _find_min_neighbours(edges).withColumnRenamed("node", "component")
    return edges.join(min_df, "component", "left").select(
        "node", F.coalesce("lowest", "component").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src = F.when(F.col("component") == F.col("lowest"), F.col("node")).otherwise(
        F.col("component")
    )
    return edges.join(_find_min_neighbours(edges), "node").select(
        src.alias("node"), F.col("lowest").alias("component")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1").alias("busy"))
        .filter("busy")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``component``, the minimum node reachable from it.

    The minimum nodes themselves are omitted. Each task holds about ``EDGES_PER_TASK`` edges at a time, neighbours are
    only aggregated or joined, and each step is materialised, so the job tolerates huge components and executor loss.
    """
    edges = edge_list.select(*(F.col(name).cast("long") for name in edge_list.columns))
    while True:
        edges = stored(edges)
        n_partitions = max(math.ceil(edges.count() / EDGES_PER_TASK), 1)
        edges = stored(_contract_edges(edges.coalesce(n_partitions), EDGES_PER_TASK))
        if n_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges)).distinct()
