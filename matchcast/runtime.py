"""Spark runtime helpers: scratch directories, reliable checkpoints, bounded collects and concurrent actions."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchcast.sources.files import ManagedDirectory

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_REPORT_ROWS = 10_000
CORES_PER_WRITER = 8
# Play rows take about 35 times as much space in memory as in Parquet.
SMALL_SPLIT_BYTES = 16 << 20
MAX_OPEN_FILES = 16
MIN_ROWS_PER_FILE = 8_192

# Spark local property: scoped to one thread and inherited by the threads that a job starts.
_SCRATCH_PROPERTY = "matchcast.scratch"

_settings_lock = threading.RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary directory."""
    with _settings_lock:
        folder = (
            spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if not folder:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="matchcast-")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")


def _get_working_dir(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY) or get_shared_dir(
        spark
    )


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active ``scratch`` directory, or under the shared directory if there is none."""
    return f"{_get_working_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _use_working_dir(spark: SparkSession, folder: ManagedDirectory) -> Iterator[None]:
    previous_path = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, folder.path)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, previous_path)


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[None]:
    """Store a block's intermediate tables in a temporary directory that is deleted on exit, even on failure.

    Any output needed afterwards must be written to a separate path before the block exits. Blocks can be nested, and
    blocks in different threads are isolated from each other.
    """
    folder = ManagedDirectory(spark, _get_working_dir(spark), label)
    try:
        with _use_working_dir(spark, folder):
            yield
    finally:
        folder.remove()


def with_small_splits(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session with small input splits, to avoid spills when an action sorts wide rows.

    The session also enables concurrent output writers, so a partitioned write keeps a file open for each of its first
    few partitions instead of sorting by partition. Both settings are session-scoped, so they are applied to a copy of
    the session and do not affect other jobs.
    """
    spark = df.sparkSession
    view_name = f"matchcast_{uuid.uuid4().hex}"
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        SMALL_SPLIT_BYTES,
    )
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # Application-level configs cannot be set at runtime, but they already apply to the new session.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    isolated_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    )
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        isolated_session.catalog.dropGlobalTempView(view_name)


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that later steps can reuse it even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, small_tasks: bool = False) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back.

    Unlike ``checkpoint_to_shared_dir``, this gives the planner size statistics, so it can broadcast a small result.
    """
    path = make_unique_path(df.sparkSession, "step")
    (with_small_splits(df) if small_tasks else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_materialized_steps(
    df: DataFrame,
    steps: Iterable[Callable[[DataFrame], DataFrame]],
    materialize: Callable[[DataFrame], DataFrame] = written,
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result as the next step's input, and return the final result.

    A step's intermediate tables and the previous result are deleted once its own result is written, so at most two
    results exist at a time regardless of the number of steps. On failure, all results are deleted.
    """
    spark = df.sparkSession
    with ExitStack() as failure_cleanup:
        previous_dir = None
        for step in steps:
            result_dir = ManagedDirectory(spark, _get_working_dir(spark), "result")
            failure_cleanup.callback(result_dir.remove)
            with scratch(spark, "step"):
                result_df = step(df)
                with _use_working_dir(spark, result_dir):
                    df = materialize(result_df)
            if previous_dir:
                previous_dir.remove()
            previous_dir = result_dir
        failure_cleanup.pop_all()
    return df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a block. This leaves no files behind, so it suits per-batch steps."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if ``df`` has fewer partitions than cores, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def cluster_for_write(
    df: DataFrame, partition_cols: Sequence[str], key: str, *extra_exprs: Column
) -> DataFrame:
    """Repartition so that each output partition is written by only a few tasks, avoiding many small files.

    Rows are salted by a hash of ``key``, with more salt buckets on larger clusters. ``extra_exprs`` are additional
    repartitioning expressions that spread the rows further.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores,
        *partition_cols,
        F.pmod(F.xxhash64(key), F.lit(max(num_cores // CORES_PER_WRITER, 1))),
        *extra_exprs,
    )


def is_clustered(df: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Return whether a partitioned write would average at least ``MIN_ROWS_PER_FILE`` rows per file without a shuffle."""
    (avg_rows_per_file,) = (
        df.groupBy(F.spark_partition_id(), *partition_cols)
        .count()
        .agg(F.avg("count"))
        .first()
    )
    return (avg_rows_per_file or 0) >= MIN_ROWS_PER_FILE


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}, found more")
    return rows


def log_report(
    logger: logging.Logger, title: str, report_df: DataFrame
) -> list[dict[str, Any]]:
    """Log a small aggregate and return its rows."""
    rows = sorted(
        (
            row.asDict()
            for row in collect_bounded(report_df, MAX_REPORT_ROWS, f"rows of {title}")
        ),
        key=str,
    )
    logger.info("%s: %s", title, rows)
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows such as fitted values or a report, using Arrow so the planner knows its size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Eagerly collect the lookup side of a join and broadcast it to avoid shuffling the other side.

    If ``df`` has more than ``max_rows`` rows, it is returned unchanged for a regular join.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    return (
        df
        if len(arrow_table) > max_rows
        else F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
    )


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
