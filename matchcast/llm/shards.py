"""Sorted shard files written directly by tasks, with deterministic range partitioning, atomic writes and a manifest.

A task writes each file under a temporary name and renames it on completion. File names and contents depend only on the
rows, so task retries are idempotent. The manifest is written last, and readers open only the files it lists.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from matchcast.llm.expressions import let
from matchcast.llm.tasks import limit_batch_bytes
from matchcast.runtime import make_unique_path
from matchcast.sources.files import exists, list_names, get_qualified_uri

MANIFEST_NAME = "manifest"
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class KeyRanges:
    """A range partitioner with ``count`` key ranges of roughly equal row count."""

    count: int
    bounds: Column

    @classmethod
    def of(cls, df: DataFrame, key: Column, rows_per_range: int) -> "KeyRanges":
        """Compute range bounds from a hash-based key sample. Unlike Spark's own bounds, these are deterministic.

        Collects about ``SAMPLES_PER_RANGE`` keys per range. The range count is capped at ``MAX_RANGES``, beyond which
        ranges hold more than ``rows_per_range`` rows.
        """
        keys = df.select(key.alias("key"))
        n_rows = max(keys.count(), 1)
        n_ranges = min(math.ceil(n_rows / rows_per_range), MAX_RANGES)
        sampled_keys = keys.where(
            F.pmod(F.xxhash64("key"), F.lit(n_rows)) < n_ranges * SAMPLES_PER_RANGE
        )
        sample = json.loads(
            sampled_keys.agg(F.to_json(F.sort_array(F.collect_set("key")))).first()[0]
        )
        bounds = [
            sample[i]
            for i in sorted(
                {len(sample) * n // n_ranges for n in range(1, n_ranges)} - {0}
            )
        ]
        return cls(
            len(bounds) + 1,
            F.from_json(
                F.lit(json.dumps(bounds)), ArrayType(keys.schema["key"].dataType)
            ),
        )

    def number(self, key: Column) -> Column:
        """Return the index of the range that contains ``key``, using binary search."""

        def binary_search(value: Column) -> Column:
            steps = F.array(
                *(F.lit(2**level) for level in reversed(range(self.count.bit_length())))
            )
            return F.aggregate(
                steps,
                F.lit(0),
                lambda low, step: F.when(
                    F.get(self.bounds, low + step - 1) <= value, low + step
                ).otherwise(low),
            )

        return let(key, binary_search)

    def sort(self, df: DataFrame, key: Column, *tie_breakers: str) -> DataFrame:
        """Repartition into one sorted partition per range, in range order."""
        return df.repartitionById(self.count, self.number(key)).sortWithinPartitions(
            key, *tie_breakers
        )


@dataclass(frozen=True)
class ShardFolder:
    """A directory on a file system accessible to both Spark and PyArrow, such as a shared mount, HDFS or S3."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "ShardFolder":
        return cls(get_qualified_uri(spark, path))

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        file_system, root = fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        return file_system, f"{root}/{name}"

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing, and rename it to ``name`` only if the block exits without an error."""
        file_system, final_path = self._locate(name)
        parent_dir = final_path.rpartition("/")[0]
        file_system.create_dir(parent_dir)
        temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.pending"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        file_system.move(temp_path, final_path)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for reading, memory-mapped if it is on the local file system."""
        file_system, path = self._locate(name)
        return (
            pa.memory_map(path)
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file(path)
        )


@dataclass(frozen=True)
class SideTable:
    """A table that each task streams directly from shared storage, avoiding a collect or broadcast."""

    folder: ShardFolder
    names: tuple[str, ...]

    def batches(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        for name in self.names:
            with self.folder.open(name) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    batch_size, use_threads=False
                )


def write_side_table(df: DataFrame) -> SideTable:
    spark = df.sparkSession
    path = make_unique_path(df.sparkSession, "side")
    df.write.parquet(path)
    return SideTable(
        ShardFolder.at(spark, path),
        tuple(n for n in list_names(spark, path) if n.endswith(".parquet")),
    )


def read_array(file: pa.NativeFile, dtype: str, start: int, count: int) -> np.ndarray:
    """Read ``count`` values from a flat binary file, starting at index ``start``. Zero-copy if memory-mapped."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(file.read_buffer(count * itemsize), dtype)


def write_shards(
    df: DataFrame,
    path: str,
    write_range: Callable[[ShardFolder, int, Iterator[pa.RecordBatch]], Iterator[dict]],
    entry_schema: str,
) -> DataFrame:
    """Lazily write each partition with ``write_range(folder, partition_id, batches)``, which yields an entry per file.

    The result must be evaluated only once. Raises ``FileExistsError`` if ``path`` exists, so nothing is overwritten.
    """
    spark = df.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    limit_batch_bytes(spark)
    folder = ShardFolder.at(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(entry_schema))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            list(write_range(folder, TaskContext.get().partitionId(), batches)), schema
        )

    return df.mapInArrow(write_partition, entry_schema)


def commit_manifest(entries: DataFrame, path: str) -> DataFrame:
    entries.write.parquet(f"{path}/{MANIFEST_NAME}")
    return read_manifest(entries.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, with one row per file. Raises ``FileNotFoundError`` if the write was not committed."""
    if not exists(spark, f"{path}/{MANIFEST_NAME}/_SUCCESS"):
        raise FileNotFoundError(f"{path} has no committed manifest")
    return spark.read.parquet(f"{path}/{MANIFEST_NAME}")


def read_shards(
    spark: SparkSession,
    path: str,
    read_file: Callable[[ShardFolder, dict, pa.Schema], Iterator[pa.RecordBatch]],
    row_schema: str,
) -> DataFrame:
    """Read each file in the manifest with ``read_file(folder, entry, schema)``, using one task per file."""
    entries = read_manifest(spark, path)
    folder = ShardFolder.at(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(row_schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(folder, entry, schema)

    n_partitions = min(max(entries.count(), 1), MAX_RANGES)
    n_ranges = (entries.agg(F.max("range")).first()[0] or 0) + 1
    partition_id = F.pmod(
        F.col("sequence").cast("long") * n_ranges + F.col("range"), F.lit(n_partitions)
    ).cast("int")
    return entries.repartitionById(n_partitions, partition_id).mapInArrow(
        read_partition, row_schema
    )
