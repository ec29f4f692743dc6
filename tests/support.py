"""Test helpers for building small feeds and comparing DataFrames."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from matchcast.queries.sql import build_equivalent_sql
from matchcast.sources.schemas import FEED_SCHEMAS

_OUTCOME = pa.struct(
    {"name": pa.string(), "price": pa.float64(), "point": pa.float64()}
)
_MARKET = pa.struct(
    {"key": pa.string(), "last_update": pa.string(), "outcomes": pa.list_(_OUTCOME)}
)
_BOOKMAKERS = pa.list_(
    pa.struct(
        {"key": pa.string(), "last_update": pa.string(), "markets": pa.list_(_MARKET)}
    )
)
_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_feed(name, rows):
    """Build an Arrow table with the feed's schema from dict rows. Missing columns are null."""
    arrow_types = {
        column: _TYPES.get(data_type, _BOOKMAKERS)
        for column, data_type in FEED_SCHEMAS[name].columns.items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(arrow_types))


def feed(spark, name, rows=()):
    return spark.createDataFrame(make_arrow_feed(name, rows), FEED_SCHEMAS[name].ddl)


def write_feeds(folder, **rows):
    """Write every feed to ``folder`` as Parquet. Feeds that are not provided are written as empty tables."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in FEED_SCHEMAS:
        pq.write_table(
            make_arrow_feed(name, rows.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_feed(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_game(game_id, week=1, home="A", away="B", **columns):
    defaults = {"season": 2020, "game_type": "REG"}
    return (
        defaults
        | {"game_id": game_id, "week": week, "home_team": home, "away_team": away}
        | columns
    )


def make_play(play_id, **columns):
    defaults = {
        "game_id": "g",
        "season": 2020,
        "week": 1,
        "season_type": "REG",
        "play_type": "pass",
    }
    return defaults | {"play_id": play_id, "posteam": "A", "defteam": "B"} | columns


def run_sql(folder, statement):
    with duckdb.connect() as conn:
        conn.sql("SET timezone = 'UTC'")
        for name in FEED_SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table().to_pandas()


def run_reference_sql(folder, name):
    """Run the reference SQL file ``name`` in DuckDB against the feeds in ``folder``."""
    return run_sql(folder, build_equivalent_sql(name))


def to_pandas(df):
    return df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()


def collect_column(df, name, order_by):
    return [row[name] for row in df.orderBy(order_by).collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames have the same columns and rows in any order, comparing numbers within ``tolerance``."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(expected)
    non_float_cols = [
        name
        for name in actual
        if "f" not in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]
    sort_cols = [
        *non_float_cols,
        *(name for name in actual if name not in non_float_cols),
    ]
    actual, expected = (
        df.sort_values(sort_cols).reset_index(drop=True) for df in (actual, expected)
    )
    for name in actual:
        actual_col = actual[name]
        expected_col = expected[name]
        if actual_col.dtype.kind in "fi":
            np.testing.assert_allclose(
                actual_col.astype(float),
                expected_col.astype(float),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            mismatch = (actual_col != expected_col) & ~(
                actual_col.isna() & expected_col.isna()
            )
            assert (
                not mismatch.any()
            ), f"{name}: {actual_col[mismatch].tolist()[:3]} instead of {expected_col[mismatch].tolist()[:3]}"


def read_sheets(folder):
    """Read the single CSV file in each weekly ``slate`` partition, keyed by partition value."""
    sheets = {}
    for partition_dir in sorted(Path(folder).glob("slate=*")):
        (csv_path,) = partition_dir.glob("*.csv")
        sheets[partition_dir.name.removeprefix("slate=")] = pd.read_csv(
            csv_path, keep_default_na=False
        )
    return sheets
