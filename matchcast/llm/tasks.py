"""Execution helpers for operators: size-bounded Arrow batches, per-worker model caching and materialisation."""

import ctypes
import gc
import os
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchcast.runtime import written

T = TypeVar("T")

SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256
MAX_LOOKUP_ROWS = 500_000
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_batch_bytes(spark: SparkSession, n_slices: int = 8) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    The default limit of 10,000 rows allows very large batches when each row is a document.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(n_slices * SLICE_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise retain their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_row_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes or list elements each. Oversized rows are never split."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    row_sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def to_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with the given schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_arrow_columns(
    df: DataFrame, schema: str, compute: Callable[..., Sequence[Any]], *inputs: Column
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name, without a shuffle.

    ``compute`` receives one Arrow array per input, sliced according to the size of the first input, and returns one
    array per new column. Only the input columns are serialised to the Python worker.
    """
    limit_batch_bytes(df.sparkSession, n_slices=3)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for rows in iter_row_slices(columns[0]):
                yield to_record_batch(
                    compute(*(column[rows] for column in columns)), arrow_schema
                ).to_struct_array()
        release_memory()

    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in df.drop(*output_schema.names).columns
    ]
    return df.select(
        *passthrough_cols,
        F.inline(F.array(F.arrow_udf(compute_batches, output_schema)(input_struct))),
    )


class WorkerSingleton(Generic[T]):
    """Lazily evaluate ``build(*arguments)`` once per Python worker rather than once per task.

    The function and its arguments are broadcast once per executor. The caller is responsible for keeping the
    arguments small enough to broadcast.
    """

    def __init__(self, spark: SparkSession, build: Callable[..., T], *arguments: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((build, arguments))}
        )

    def get(self) -> T:
        cache = self._broadcast.value
        if "built" not in cache:
            build, arguments = pickle.loads(cache["recipe"])
            gc.collect()
            cache["built"] = build(*arguments)
            release_memory()
        return cache["built"]


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage, where it survives executor loss, and clean up its shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_CONF_KEY, None) is not None:
        return written(df)
    conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return written(df)
    finally:
        conf.unset(SHUFFLE_CLEANUP_CONF_KEY)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast join hint if ``lookup_df`` has at most ``MAX_LOOKUP_ROWS`` rows.

    Expects a materialised table with a few fixed-width columns. A larger table is shuffled, and because it is read
    directly from files, adaptive query execution can split skewed partitions.
    """
    return F.broadcast(lookup_df) if lookup_df.count() <= MAX_LOOKUP_ROWS else lookup_df


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
