"""Stage tables partitioned by season, so that incremental updates rewrite only the affected seasons.

Team-week tables are also bucketed and sorted by key, so they can be joined to games without being shuffled.
"""

import math
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.config import TEAM_WEEK_KEY, WEEK_KEY
from matchcast.operators.columns import quoted
from matchcast.operators.lookups import is_broadcastable
from matchcast.operators.packing import unpack_columns
from matchcast.sources import files
from matchcast.sources.layout import Layout, season_folder
from matchcast.sources.tables import create_parquet_writer

CORES_PER_BUCKET = 4
# One task joins all games in a bucket. The minimum justifies the task overhead; the maximum is about 500 MB of rows.
MIN_GAMES_PER_BUCKET = 4_096
MAX_GAMES_PER_BUCKET = 32_768

# Spark cannot bucket by a partition column, so the data files store a copy of the season.
_BUCKET_KEY = ["bucket_season", "week", "team"]


class SeasonChanges(NamedTuple):
    """The ``seasons`` to rewrite, and the path of the table's ``earlier`` version in a sibling directory."""

    earlier: str
    seasons: Collection[int]


def get_default_bucket_count(spark: SparkSession, n_games: int = 0) -> int:
    """Return one bucket per few cores for small schedules, growing to one per core, then enough to cap bucket size."""
    cores = spark.sparkContext.defaultParallelism
    useful_parallelism = min(cores, n_games // MIN_GAMES_PER_BUCKET)
    return max(
        cores // CORES_PER_BUCKET,
        useful_parallelism,
        math.ceil(n_games / MAX_GAMES_PER_BUCKET),
        1,
    )


@dataclass(frozen=True)
class SeasonWriter:
    """Writes a table partitioned by season (and week, with ``by_week``) and reads it back, as ``read_table`` would.

    ``buckets`` requires one row per team-week. With ``change``, only the changed seasons are computed and written;
    the rest are referenced from the previous version. ``unpack`` expands packed values into columns.
    """

    by_week: bool = False
    buckets: int = 0
    change: SeasonChanges | None = None
    unpack: bool = False

    def __call__(self, df: DataFrame, path: str) -> DataFrame:
        spark = df.sparkSession
        partition_columns = WEEK_KEY if self.by_week else ["season"]
        if self.change:
            df = df.filter(F.col("season").isin(*self.change.seasons))
        if self.buckets:
            bucket_id = F.pmod(F.hash(*_BUCKET_KEY), self.buckets)
            n_tasks = self.buckets * CORES_PER_BUCKET
            output_df = (
                df.withColumn(_BUCKET_KEY[0], F.col("season"))
                .repartitionById(
                    n_tasks,
                    F.pmod("season", CORES_PER_BUCKET) * self.buckets + bucket_id,
                )
                .sortWithinPartitions(*partition_columns, bucket_id, *_BUCKET_KEY)
            )
        elif self.by_week or self.unpack:
            # With many partitions or columns, per-file overhead justifies a shuffle to reduce the file count.
            # Rebalancing splits a large partition across tasks according to its size.
            output_df = df.hint(
                "rebalance", *map(F.col, partition_columns)
            ).sortWithinPartitions(partition_columns)
        else:
            output_df = df
        # Unpack after the shuffle and sort, which need far less generated code and time on packed rows.
        output_df = unpack_columns(output_df) if self.unpack else output_df

        if self.buckets:
            with _temp_external_table(spark) as table_name:
                writer = (
                    create_parquet_writer(output_df, partition_columns)
                    .bucketBy(self.buckets, _BUCKET_KEY)
                    .sortBy(_BUCKET_KEY)
                )
                writer.saveAsTable(
                    table_name, path=files.get_qualified_path(spark, path)
                )
        else:
            create_parquet_writer(output_df, partition_columns).parquet(path)
        schema = StructType(
            [field for field in output_df.schema if field.name != _BUCKET_KEY[0]]
        )
        layout = Layout(schema.jsonValue(), buckets=self.buckets)
        if self.change:
            layout = replace(
                layout,
                redone=sorted(self.change.seasons),
                kept=_list_unchanged_partitions(spark, self.change),
            )
        layout.save(spark, path)
        return layout.read_seasons(spark, path)


def _list_unchanged_partitions(
    spark: SparkSession, change: SeasonChanges
) -> dict[str, list[str]]:
    partitions = Layout.find(spark, change.earlier).season_folders(
        spark, change.earlier
    )
    changed = set(map(season_folder, change.seasons))
    return {
        base_path.rpartition("/")[2]: unchanged
        for base_path, names in partitions.items()
        if (unchanged := sorted({*names} - changed))
    }


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name, since bucketing requires the catalog. Dropping the table on exit keeps its files."""
    table_name = f"matchcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def co_partitioned(
    spark: SparkSession,
    path: str,
    layout: Layout,
    seasons: Collection[int] | None = None,
) -> Iterator[DataFrame]:
    """Yield a bucketed table that, within the context, can be joined on season, week and team without being shuffled.

    ``season`` comes from the copy in the data files. With the partition column, Spark would plan a dynamic partition
    pruning subquery for every join in a chain, each containing all preceding joins.
    """
    stored_schema = layout.fields.add(_BUCKET_KEY[0], layout.fields["season"].dataType)

    def use_bucket_season(df: DataFrame) -> DataFrame:
        renamed_df = df.drop("season").withColumnRenamed(_BUCKET_KEY[0], "season")
        return renamed_df.select(
            *(
                F.col(quoted(f.name)).alias(f.name, metadata=f.metadata)
                for f in layout.fields
            )
        )

    unbucketed_df = replace(layout, schema=stored_schema.jsonValue()).read_seasons(
        spark, path, seasons
    )
    if is_broadcastable(unbucketed_df):
        yield use_bucket_season(unbucketed_df)
        return

    def location_sql(directory: str) -> str:
        return (
            "LOCATION '"
            + files.get_qualified_path(spark, directory)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
            + "'"
        )

    partitioning_sql = f"PARTITIONED BY (season) CLUSTERED BY ({', '.join(_BUCKET_KEY)}) INTO {layout.buckets} BUCKETS"
    partitions = layout.season_folders(spark, path, seasons).items()
    partition_specs = [
        f"PARTITION ({name}) {location_sql(f'{base_path}/{name}')}"
        for base_path, names in partitions
        for name in names
    ]
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({stored_schema.toDDL()}) USING parquet {partitioning_sql} {location_sql(path)}"
        )
        if partition_specs:
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        yield use_bucket_season(spark.table(table_name))


def find_changed_seasons(old_df: DataFrame, new_df: DataFrame) -> list[int] | None:
    """Return the seasons whose row-hash sums differ, or None if the schemas differ or a changed season is null."""
    if dict(old_df.dtypes) != dict(new_df.dtypes):
        return None
    hash_dfs = [
        df.select(
            "season",
            (sign * F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")).alias(
                "hash"
            ),
        )
        for sign, df in ((-1, new_df.limit(0).unionByName(old_df)), (1, new_df))
    ]
    checksum_diff_df = (
        hash_dfs[0]
        .union(hash_dfs[1])
        .groupBy("season")
        .agg(F.sum("hash").alias("balance"))
    )
    seasons = [row.season for row in checksum_diff_df.filter("balance <> 0").collect()]
    return None if None in seasons else sorted(seasons)
