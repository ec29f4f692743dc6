"""Readers and writers for CSV and Parquet tables."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from matchcast.operators.checks import get_observed_metrics
from matchcast.operators.columns import quoted
from matchcast.operators.packing import numeric_column_names
from matchcast.sources import files
from matchcast.sources.layout import Layout
from matchcast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# With at least this many numeric columns, dictionary encoding takes a third of the write time and saves no space.
WIDE_TABLE_MIN_COLUMNS = 100

_CSV_DIALECT = {"header": True, "escape": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A custom null marker lets the reader distinguish a quoted empty string from an empty field, which is null.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": r"\N"}


def is_csv(path: str) -> bool:
    return str(path).rstrip("/").lower().endswith(".csv")


def read_table(
    spark: SparkSession,
    path: str,
    infer_csv_types: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV if the path ends in ``.csv``, otherwise Parquet. Versioned tables are read at their current version.

    A CSV file is splittable only with ``multi_line`` disabled, which requires that no field has a line break.
    ``write_table`` records this and the schema in a sidecar file, so its output is read in one pass, split if possible.
    Without ``infer_csv_types``, all CSV columns are read as strings.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    is_directory = not files.is_file(spark, path)
    if is_directory and (table := VersionedTable(spark, path)).exists():
        return table.read()
    layout = Layout.find(spark, path) if is_directory else None
    if not is_csv(path):
        return layout.read_seasons(spark, path) if layout else spark.read.parquet(path)
    reader = spark.read.options(**_CSV_READ_OPTIONS)
    if layout:
        return reader.csv(
            path,
            layout.fields if infer_csv_types else None,
            multiLine=layout.multi_line,
        )
    return reader.csv(path, inferSchema=infer_csv_types, multiLine=multi_line)


def read_first_existing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    for path in paths:
        if files.exists(spark, path):
            return read_table(spark, path)
    raise FileNotFoundError(f"no table at any of: {', '.join(paths)}")


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that exist, logging a warning for each missing one."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    for path in paths:
        if path not in existing_paths:
            log.warning("skipping %s: it is not available", path)
    return existing_paths


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _create_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def create_parquet_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    writer = _create_writer(df, partition_by).format("parquet")
    return writer.option(
        "parquet.enable.dictionary",
        len(numeric_column_names(df)) < WIDE_TABLE_MIN_COLUMNS,
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` as CSV or Parquet, depending on the extension, and read it back."""
    spark = df.sparkSession
    if not is_csv(path):
        create_parquet_writer(df, partition_by).parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    string_exprs = [
        F.lit("".join(df.columns)),
        *(quoted(name) for name, data_type in df.dtypes if data_type == "string"),
    ]
    observation = Observation()
    has_line_break = F.bool_or(F.concat_ws("", *string_exprs).rlike(r"[\r\n]")).alias(
        "line_break"
    )
    _create_writer(df.observe(observation, has_line_break), partition_by).options(
        **_CSV_WRITE_OPTIONS
    ).csv(path)
    Layout(
        df.schema.jsonValue(),
        multi_line=bool(get_observed_metrics(observation).get("line_break")),
    ).save(spark, path)
    return read_table(spark, path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker or a committed version."""
    return (
        files.exists(spark, f"{path}/_SUCCESS") or VersionedTable(spark, path).exists()
    )
