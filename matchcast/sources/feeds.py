"""Readers that load the input feeds and conform them to their declared schemas."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.config import MAX_WEEKS
from matchcast.operators.columns import MissingColumnsError, find_first_column, quoted
from matchcast.runtime import collect_bounded, run_concurrently, create_small_df
from matchcast.sources import files
from matchcast.sources.schemas import FEED_SCHEMAS, FeedSchema
from matchcast.sources.tables import filter_existing_paths, read_table, union_by_name

log = logging.getLogger(__name__)

DATE_COLUMNS = ("game_date", "gameday", "start_time")
UNAVAILABLE = "unavailable"


@dataclass(frozen=True)
class Feeds:
    """Reader for the input feeds, optionally filtered to ``seasons`` (all by default).

    A feed is read from ``<folder>/<name>.parquet``, ``<name>.csv`` or ``<name>``, each a file or a directory.
    ``paths`` overrides this per feed with one or more paths (e.g. one per season), whose schemas may differ.

    With ``inspect``, a feed's files are listed once, and their columns are validated and cast. Otherwise the feed
    is assumed to be ``<name>.parquet`` with the declared schema, which saves one Spark job per feed.

    By default, game dates come from a single column for the whole schedule. With ``dates_per_row``, each game uses
    the first valid date among ``DATE_COLUMNS``. Disable ``multi_line_csv`` to make large CSV files splittable.
    """

    spark: SparkSession
    folder: str
    seasons: Sequence[int] | None = None
    paths: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    inspect: bool = True
    dates_per_row: bool = False
    multi_line_csv: bool = True
    _opened: dict[str, list[DataFrame]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def declared(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(spark, folder, inspect=False)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, required: Iterable[str] = ()) -> DataFrame:
        """Read a feed. Its key columns and ``required`` must be present; other missing columns are null-filled."""
        schema = FEED_SCHEMAS[name]
        if not self.inspect:
            return self._in_seasons(
                self.spark.read.schema(schema.ddl).parquet(
                    f"{self.folder}/{name}.parquet"
                )
            )
        dfs = self._open(name)
        if self.dates_per_row and "gameday" in schema.columns:
            dfs = map(with_first_valid_date, dfs)
        return self._in_seasons(
            union_by_name([conform_to_schema(df, name, required) for df in dfs])
        )

    def versions(self, names: Iterable[str]) -> dict[str, str]:
        """Return a fingerprint per feed, computed from the paths, sizes and modification times of its input files.

        Files that arrive later are not read, so all jobs sharing this instance see the same snapshot of the feeds.
        """

        def hash_input_files(name: str) -> DataFrame | None:
            try:
                paths = [path for df in self._open(name) for path in df.inputFiles()]
            except FileNotFoundError:
                return None
            files_df = (
                self.spark.read.format("binaryFile").load(list(map(unquote, paths)))
                if paths
                else None
            )
            return files_df and files_df.select(
                F.lit(name).alias("feed"),
                F.xxhash64("path", "length", "modificationTime"),
            )

        fingerprints = dict.fromkeys(names, UNAVAILABLE)
        if hash_dfs := list(
            filter(
                None,
                run_concurrently(
                    self.spark,
                    *(partial(hash_input_files, name) for name in fingerprints),
                ),
            )
        ):
            hashes_df = union_by_name(hash_dfs).toDF("feed", "hash")
            fingerprints |= dict(
                hashes_df.groupBy("feed").agg(F.hex(F.bit_xor("hash"))).collect()
            )
        return fingerprints

    def with_path(self, name: str, path: str) -> "Feeds":
        """Return a copy that reads feed ``name`` from ``path``. Other feeds keep their cached file listings."""
        feeds = replace(self, paths={**self.paths, name: path}, inspect=True)
        feeds._opened.update(
            {
                feed_name: dfs
                for feed_name, dfs in dict(self._opened).items()
                if feed_name != name
            }
        )
        return feeds

    def with_rows(self, name: str, df: DataFrame) -> "Feeds":
        """Return a copy with feed ``name`` replaced by ``df``."""
        feeds = replace(self, inspect=True)
        feeds._opened.update(self._opened | {name: [df]})
        return feeds

    def read_or_empty(self, name: str) -> DataFrame:
        """Read an optional feed, returning an empty DataFrame if it is unavailable or lacks key columns."""
        try:
            return self.read(name)
        except (FileNotFoundError, MissingColumnsError) as error:
            log.warning("going on without %s: %s", name, error)
            return create_small_df(self.spark, [], FEED_SCHEMAS[name].ddl)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed's Parquet files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(FEED_SCHEMAS[name].ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        streams = [reader.parquet(self._watchable(path)) for path in self._locate(name)]
        return self._in_seasons(union_by_name(streams))

    def _open(self, name: str) -> list[DataFrame]:
        if name not in self._opened:
            options = {"infer_csv_types": False, "multi_line": self.multi_line_csv}
            self._opened[name] = [
                read_table(self.spark, path, **options) for path in self._locate(name)
            ]
        return self._opened[name]

    def _locate(self, name: str) -> list[str]:
        override = self.paths.get(name)
        if override is None:
            default_paths = (
                f"{self.folder}/{name}{extension}"
                for extension in (".parquet", ".csv", "")
            )
            existing_paths = next(
                ([path] for path in default_paths if files.exists(self.spark, path)), []
            )
        else:
            existing_paths = filter_existing_paths(
                self.spark, [override] if isinstance(override, str) else override
            )
        if not existing_paths:
            raise FileNotFoundError(f"feed {name} is not at {override or self.folder}")
        return existing_paths

    def _watchable(self, path: str) -> str:
        """Convert a single-file path to a glob, since the file stream source requires a directory or a glob."""
        return f"{path[:-1]}[{path[-1]}]" if files.is_file(self.spark, path) else path

    def _in_seasons(self, df: DataFrame) -> DataFrame:
        if self.seasons is None or "season" not in df.columns:
            return df
        return df.filter(F.col("season").isin(*self.seasons))


def conform_to_schema(
    df: DataFrame, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Conform ``df`` to a feed's schema: resolve column aliases, cast types and add missing columns as null."""
    schema = FEED_SCHEMAS[name]
    source_types = dict(df.dtypes)
    required_columns = dict.fromkeys((*schema.required, *required))
    missing = [
        column
        for column in required_columns
        if not find_first_column(source_types, schema.names_for(column))
    ]
    if missing:
        raise MissingColumnsError(name, missing)
    if df.dtypes == list(schema.columns.items()):
        return df
    return df.selectExpr(
        *(
            f"{_cast_column_sql(schema, column, source_types)} AS {quoted(column)}"
            for column in schema.columns
        )
    )


def with_first_valid_date(schedules: DataFrame) -> DataFrame:
    """Set each row's ``gameday`` to the first valid date among ``DATE_COLUMNS``."""
    dtypes = dict(schedules.dtypes)
    date_exprs = [
        _date_string_sql(name, dtypes[name]) for name in DATE_COLUMNS if name in dtypes
    ]
    return schedules.withColumn(
        "gameday", F.expr(f"coalesce({', '.join([*date_exprs, 'string(NULL)'])})")
    )


def _date_string_sql(column: str, data_type: str) -> str:
    """Build SQL that formats a column as ``yyyy-MM-dd``. Timestamps are converted to UTC first."""
    expr = quoted(column)
    if data_type == "timestamp":
        expr = f"convert_timezone('UTC', CAST({expr} AS timestamp_ntz))"
    return f"CAST(try_cast({expr} AS date) AS string)"


def _cast_column_sql(
    schema: FeedSchema, column: str, source_types: Mapping[str, str]
) -> str:
    """Build SQL that casts a column to its declared type. Invalid values become null instead of failing the job."""
    data_type = schema.columns[column]
    source_column = find_first_column(source_types, schema.names_for(column))
    if source_column is None:
        return f"CAST(NULL AS {data_type})"
    expr = quoted(source_column)
    if source_column == "start_time" or (
        column == "gameday" and source_types[source_column] != "string"
    ):
        return _date_string_sql(source_column, source_types[source_column])
    if source_types[source_column] == data_type:
        return expr
    if data_type == "double":
        return f"nanvl(try_cast({expr} AS double), NULL)"
    if data_type in ("int", "bigint"):
        # Integer columns that contain nulls are often exported as floats, e.g. '7.0'.
        expr = f"try_cast({expr} AS decimal(38, 9))"
    return f"try_cast({expr} AS {data_type})"


def report_missing_seasons(
    df: DataFrame, name: str, seasons: Iterable[int]
) -> list[int]:
    """Log and return the seasons that have no rows in ``df``."""
    present = {
        row.season
        for row in collect_bounded(df.select("season").distinct(), MAX_WEEKS, "seasons")
    }
    missing = [season for season in seasons if season not in present]
    if missing:
        log.warning("%s is unavailable for seasons %s", name, missing)
    return missing
