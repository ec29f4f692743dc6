"""Output tables, checkpoints and micro-batch helpers for streaming jobs.

Rows may arrive weeks late and duplicates must still be detected, so state cannot be expired with a watermark. The
stored tables hold the state instead. They are partitioned by week, and each batch reads and rewrites only the weeks
it affects. Writes are idempotent, so Spark can replay an incomplete batch without losing or duplicating rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchcast.config import GAME_WEEK_SQL, PERIOD_COL
from matchcast.runtime import cached, cluster_for_write
from matchcast.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Sink:
    """Output directory and trigger settings for a single streaming job.

    With a trigger ``interval`` such as '30 seconds' the job runs indefinitely. Otherwise it processes the
    available data and stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(self, name: str, partition_by: str | None = PERIOD_COL) -> VersionedTable:
        table = VersionedTable(self.spark, f"{self.folder}/{name}", partition_by)
        if table.partition_by != partition_by:
            raise ValueError(
                f"{table.path} is partitioned by {table.partition_by}, not by {partition_by}"
            )
        return table

    def read(self, name: str) -> DataFrame:
        return (
            VersionedTable(self.spark, f"{self.folder}/{name}").read().drop(PERIOD_COL)
        )

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: process_batch(batch_df)
            )
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )


def cluster_by_period(df: DataFrame, key: str, *extra_cols: Column) -> DataFrame:
    """Cluster rows for writing by their existing ``PERIOD_COL`` column."""
    return cluster_for_write(df, [PERIOD_COL], key, *extra_cols)


def by_week(df: DataFrame, key: str, *extra_cols: Column) -> DataFrame:
    """Derive ``PERIOD_COL`` from each row's season and week, then apply ``cluster_by_period``."""
    return cluster_by_period(
        df.withColumn(PERIOD_COL, F.expr(GAME_WEEK_SQL)), key, *extra_cols
    )


def with_first_seen_period(
    batch_df: DataFrame, period_index: VersionedTable, key: str, period_expr: str
) -> DataFrame:
    """Add ``PERIOD_COL``: the value of the SQL expression ``period_expr`` when each game or event was first seen.

    This keeps all rows for a key in one partition even if their weeks differ. ``period_index`` is an append-only
    lookup table with one narrow row per key.
    """
    with cached(
        batch_df.groupBy(key).agg(F.expr(f"min({period_expr}) AS {PERIOD_COL}"))
    ) as key_periods_df:
        period_index.insert_missing(key_periods_df, [key])
        return batch_df.join(period_index.rows_matching(key_periods_df, [key]), key)


def refresh_summary(
    summary_table: VersionedTable,
    detail_table: VersionedTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Re-aggregate the stored detail rows for the keys in a batch and upsert them into the summary table."""
    if not summary_table.exists():
        summary_table.overwrite(aggregate(detail_table.read()))
        return
    with (
        cached(batch_df.select(*keys, PERIOD_COL).distinct()) as affected_keys_df,
        cached(
            aggregate(detail_table.rows_matching(affected_keys_df, keys))
        ) as updates_df,
    ):
        summary_table.upsert(updates_df, keys)
