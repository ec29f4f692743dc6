"""Tree aggregation of NumPy vectors over a DataFrame's partitions, the distributed step of every model fit."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Partial sums are tree-reduced. Each task, and the driver, receives at most FAN_IN of them,
# and no more than fit in MAX_REDUCE_BYTES (but the fan-in is always at least two).
FAN_IN = 32
MAX_REDUCE_BYTES = 64 << 20
# A fit collects a sum on every pass. If the final partial sums together exceed this size, a task reduces them first.
MAX_COLLECT_BYTES = 64 << 10

Batches = Iterator[pa.RecordBatch]


def sum_over_partitions(
    df: DataFrame, size: int, partition_fn: Callable[[Batches], Iterable[np.ndarray]]
) -> np.ndarray:
    """Sum all vectors of length ``size`` that ``partition_fn`` yields for each partition's Arrow batches.

    ``df`` should be materialised (written, cached or checkpointed), since fits scan it many times.
    """

    def compute_partial_sums(
        input_df: DataFrame, vectors_fn: Callable[[Batches], Iterable[np.ndarray]]
    ) -> DataFrame:
        def sum_partition(batches: Batches) -> Batches:
            yield pa.RecordBatch.from_pydict(
                {"total": [sum(vectors_fn(batches), np.zeros(size)).tobytes()]}
            )

        return input_df.mapInArrow(sum_partition, "total binary")

    def deserialize_sums(batches: Batches) -> Iterable[np.ndarray]:
        return (
            np.frombuffer(total.as_py())
            for batch in batches
            for total in batch["total"]
        )

    partials_df = compute_partial_sums(df, partition_fn)
    n_partials = df.rdd.getNumPartitions()
    fan_in = min(max(MAX_REDUCE_BYTES // (8 * size), 2), FAN_IN)
    while n_partials > min(max(MAX_COLLECT_BYTES // (8 * size), 1), fan_in):
        n_partials = math.ceil(n_partials / fan_in)
        partials_df = compute_partial_sums(
            partials_df.repartition(n_partials), deserialize_sums
        )
    return sum(deserialize_sums(partials_df.toArrow().to_batches()), np.zeros(size))
