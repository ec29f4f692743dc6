"""Sidecar file with table metadata that the data files do not record."""

from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchcast.sources import files

_LAYOUT_FILENAME = "_LAYOUT.json"


def season_folder(season: int) -> str:
    return f"season={season}"


@dataclass(frozen=True)
class Layout:
    """Table metadata. ``schema`` preserves a CSV table's types; ``multi_line`` is set if any field has a line break.

    A season-partitioned table may be bucketed by team-week into ``buckets`` buckets. After an incremental write,
    ``redone`` lists the rewritten seasons and ``kept`` maps sibling table names to the partitions reused from them.
    """

    schema: dict
    multi_line: bool = False
    buckets: int = 0
    redone: list[int] | None = None
    kept: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "Layout | None":
        return (
            cls(**files.read_json(spark, f"{path}/{_LAYOUT_FILENAME}"))
            if files.exists(spark, f"{path}/{_LAYOUT_FILENAME}")
            else None
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/{_LAYOUT_FILENAME}", asdict(self))

    @property
    def fields(self) -> StructType:
        return StructType.fromJson(self.schema)

    def season_folders(
        self, spark: SparkSession, path: str, seasons: Collection[int] | None = None
    ) -> dict[str, list[str]]:
        """Map ``path`` and each referenced sibling table to its partition directories, optionally for ``seasons`` only."""
        own_partitions = [
            name for name in files.list_names(spark, path) if name.startswith("season=")
        ]
        partitions = {path: own_partitions} | {
            f"{path.rpartition('/')[0]}/{sibling}": names
            for sibling, names in self.kept.items()
        }
        if seasons is not None:
            partitions = {
                base_path: sorted({*names} & {*map(season_folder, seasons)})
                for base_path, names in partitions.items()
            }
        return {base_path: names for base_path, names in partitions.items() if names}

    def read_seasons(
        self, spark: SparkSession, path: str, seasons: Collection[int] | None = None
    ) -> DataFrame:
        """Read a season-partitioned table, optionally only ``seasons``. Other partitions are pruned before file listing."""
        dfs = [
            spark.read.schema(self.fields)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{name}" for name in names))
            for base_path, names in self.season_folders(spark, path, seasons).items()
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else spark.read.schema(self.fields).parquet()
        )
