"""A Parquet table with atomic commits: it can be rewritten from its own data and stays readable if a write fails.

Every write goes to a new directory and is committed by publishing a numbered JSON manifest of the table's
directories. Readers see either the old or the new version, and unchanged partitions keep their files.
Only one writer at a time is supported. Data is never deleted; see ``superseded_folders``.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.runtime import cached, collect_bounded
from matchcast.sources import files

MAX_PARTITIONS = 100_000
# Once a partition has this many small directories, the next append compacts them. Large ones are not rewritten.
COMPACT_AFTER = 32
SMALL_FOLDER_BYTES = 1 << 30

_UNPARTITIONED_KEY = "all"

TableValidator = Callable[[DataFrame], None]


class VersionedTable:
    """A versioned Parquet table. If set, ``partition_by`` must name a non-null integer column, such as the season."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        manifest_names = [
            name
            for name in files.list_names(spark, f"{self.path}/_versions")
            if name.endswith(".json")
        ]
        self._current = (
            files.read_json(spark, f"{self.path}/_versions/{manifest_names[-1]}")
            if manifest_names
            else None
        )
        self._bytes_in = cache(
            lambda folder: files.get_total_bytes(spark, f"{self.path}/{folder}")
        )
        self.partition_by = (
            self._current["partition_by"] if self._current else partition_by
        )

    def exists(self) -> bool:
        return self._current is not None

    @property
    def folders(self) -> dict[str, list[str]]:
        """The data directories of each partition, relative to the table path."""
        return self._current["folders"] if self._current else {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        if not self._current:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._read(
            self._folders_of(partitions), StructType.fromJson(self._current["schema"])
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        if not self.partition_by:
            return [_UNPARTITIONED_KEY]
        partition_rows = collect_bounded(
            rows.select(self.partition_by).distinct(), MAX_PARTITIONS, "partitions"
        )
        return [str(row[0]) for row in partition_rows]

    def rows_matching(self, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows whose key is in ``wanted``, a cached DataFrame that includes the partition column.

        Only the matching partitions are listed, and min/max key filters are pushed down for Parquet data skipping.
        """
        stored_df = self.read(self.partitions_of(wanted))
        key_ranges = wanted.selectExpr(
            *(f"struct(min({key}), max({key}))" for key in keys)
        ).first()
        for key, (min_value, max_value) in zip(keys, key_ranges, strict=True):
            stored_df = stored_df.filter(F.col(key).between(min_value, max_value))
        return stored_df.join(wanted.select(*keys), list(keys), "left_semi")

    def overwrite(self, rows: DataFrame) -> None:
        self._commit(rows, self._folders_of(None))

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        check: TableValidator | None = None,
    ) -> None:
        """Atomically drop ``partitions`` and add ``rows``. ``check`` validates the written rows before the commit."""
        self._commit(rows, self._folders_of(partitions), check)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in ``rows`` as ``merge_fn(stored_df)``. A new table is created from ``rows``."""
        if not self.exists():
            self.overwrite(rows)
        elif partitions := self.partitions_of(rows):
            self.replace_partitions(merge_fn(self.read(partitions)), partitions)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Replace stored rows that match on ``keys`` and insert the rest."""
        self.merge(
            rows,
            lambda stored_df: rows.unionByName(
                stored_df.join(rows.select(*keys), list(keys), "left_anti")
            ),
        )

    def append(self, rows: DataFrame) -> None:
        folders_to_compact = []
        for folders in self.folders.values():
            small_folders = [
                folder
                for folder in folders
                if self._bytes_in(folder) < SMALL_FOLDER_BYTES
            ]
            if len(small_folders) >= COMPACT_AFTER:
                folders_to_compact += small_folders
        self._commit(
            (
                rows.unionByName(self._read(folders_to_compact, rows.schema))
                if folders_to_compact
                else rows
            ),
            folders_to_compact,
        )

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not already stored, which makes the call idempotent."""
        if not self.exists():
            self.overwrite(rows)
            return
        with cached(rows) as incoming_df:
            existing_keys_df = self.rows_matching(incoming_df, keys).select(*keys)
            self.append(
                incoming_df.join(existing_keys_df, list(keys), "left_anti").select(
                    rows.columns
                )
            )

    def superseded_folders(self) -> list[str]:
        """List directories the current version does not reference, for a retention job to delete while no job writes."""
        referenced = set(self._folders_of(None))
        unreferenced = []
        for name in files.list_names(self.spark, f"{self.path}/_data"):
            partition_folders = set(self._parts_of(f"_data/{name}").values())
            unreferenced += (
                sorted(partition_folders - referenced)
                if partition_folders & referenced
                else [f"_data/{name}"]
            )
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def _folders_of(self, partitions: Collection[str] | None) -> list[str]:
        selected_partitions = self.folders if partitions is None else partitions
        return [
            folder
            for partition in selected_partitions
            for folder in self.folders.get(partition, [])
        ]

    def _read(self, folders: Collection[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _commit(
        self,
        rows: DataFrame,
        dropped_folders: Collection[str],
        check: TableValidator | None = None,
    ) -> None:
        added_folders = self._write(rows)
        if check:
            check(self._read(added_folders.values(), rows.schema))
        dropped_set = set(dropped_folders)
        folders = {
            name: retained
            for name, paths in self.folders.items()
            if (retained := sorted(set(paths) - dropped_set))
        }
        for partition, folder in added_folders.items():
            folders.setdefault(partition, []).append(folder)
        manifest = {
            "number": self._current["number"] + 1 if self._current else 1,
            "partition_by": self.partition_by,
            "folders": folders,
            "schema": rows.schema.jsonValue(),
        }
        files.publish_json(
            self.spark,
            f"{self.path}/_versions/{manifest['number']:010d}.json",
            manifest,
        )
        self._current = manifest

    def _write(self, rows: DataFrame) -> dict[str, str]:
        folder = f"_data/{uuid.uuid4().hex}"
        writer = rows.write
        if self.partition_by:
            # Partition by a copy of the column, so the data files keep every column and can be read on their own.
            writer = rows.withColumn(
                "partition", F.col(self.partition_by)
            ).write.partitionBy("partition")
        writer.parquet(f"{self.path}/{folder}")
        return self._parts_of(folder)

    def _parts_of(self, folder: str) -> dict[str, str]:
        """Map each partition value to its data directory within the output of a single write."""
        if not self.partition_by:
            return {_UNPARTITIONED_KEY: folder}
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return {
            name.removeprefix("partition="): f"{folder}/{name}"
            for name in names
            if name.startswith("partition=")
        }
