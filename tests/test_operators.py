import hashlib
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchcast.operators import one_hot, packing
from matchcast.operators.checks import DataCheckError, require_unique
from matchcast.operators.league_means import with_pregame_means
from matchcast.operators.ordering import exact_percentiles, with_row_number
from matchcast.operators.windows import (
    as_of_join,
    with_blocked_window_columns,
    trailing_mean_sql,
)
from matchcast.runtime import collect_bounded, create_small_df
from matchcast.sources.tables import read_table, write_table
from tests.support import assert_same_rows, collect_column

FRACTIONS = {"lowest": 0.0, "tenth": 0.1, "median": 0.5, "highest": 1.0}


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([0.0, -0.0, 0.5]) | st.floats(-1e12, 1e12),
        min_size=1,
        max_size=60,
    )
)
@example([1.0, 2.0, 3.0, 10.0])
@example([0.5 + n * 1e-13 for n in range(40)] + [0.5] * 30)
def test_percentiles_are_exact(spark, values):
    df = create_small_df(
        spark, [("a", value) for value in (*values, None)], "key string, x double"
    )
    (actual,) = exact_percentiles(df, ["key"], "x", FRACTIONS).collect()
    assert actual.n == len(values)
    assert [actual[name] for name in FRACTIONS] == pytest.approx(
        np.quantile(values, list(FRACTIONS.values())), 1e-14
    )


def test_percentiles_are_exact_when_groups_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("matchcast.operators.ordering.MAX_BROADCAST_BLOCKS", 10)
    df = spark.range(2_000).selectExpr("id div 20 AS key", "sin(id) AS x")
    expected = df.groupBy("key").agg(
        F.count("*").alias("n"), F.percentile("x", 0.3).alias("low")
    )
    assert_same_rows(exact_percentiles(df, ["key"], "x", {"low": 0.3}), expected)


def test_row_numbers_are_consecutive_across_blocks(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tokens_df = spark.range(3_000).selectExpr(
        "IF(id < 2900, 'hot', 'cold') AS key", "md5(string(id)) AS token"
    )
    expected = tokens_df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY token)) AS place"
    )
    assert_same_rows(with_row_number(tokens_df, ["key"], "token", "place"), expected)


@pytest.mark.parametrize("block_size", [1, 3, 9, 40])
def test_blocked_window_matches_single_window(spark, block_size):
    rng = random.Random(block_size)
    rows = [
        (rng.choice("aab"), position, rng.choice([None, rng.random()]))
        for position in rng.sample(range(400), 300)
    ]
    df = create_small_df(spark, rows, "key string, at int, x double")

    def build_window_exprs(window_spec):
        return {"mean": trailing_mean_sql("x", window_spec, rows=4, needs=2)}

    expected = df.withColumn(
        "mean", F.expr(build_window_exprs("PARTITION BY key ORDER BY at")["mean"])
    )
    assert_same_rows(
        with_blocked_window_columns(
            df, "key", f"at div {block_size}", ["at"], 4, build_window_exprs
        ),
        expected,
    )


def test_trailing_mean_counts_null_rows_but_averages_non_null_values(spark):
    df = create_small_df(
        spark, enumerate([1.0, 2.0, None, 4.0, 8.0, 16.0]), "at int, x double"
    )
    actual = df.selectExpr(
        "at", f"{trailing_mean_sql('x', 'ORDER BY at', rows=4, needs=2)} AS mean"
    )
    assert collect_column(actual, "mean", "at") == [None, None, 1.5, 1.5, 7 / 3, 14 / 3]


def test_as_of_join_excludes_current_week(spark):
    rows = [(2020, 2, "A", 1), (2020, 3, "A", None), (2021, 1, "A", 2)]
    facts_df = create_small_df(spark, rows, "season int, week int, team string, x int")
    weeks = [
        (2020, 2, "A"),
        (2020, 9, "A"),
        (2021, 1, "A"),
        (2021, 1, "A"),
        (2021, 2, "A"),
        (2021, 3, "B"),
    ]
    actual = as_of_join(
        create_small_df(spark, weeks, "season int, week int, team string"),
        facts_df,
        "team",
    )
    assert collect_column(actual, "x", ["season", "week"]) == [None, 1, 1, 2, None]


def test_pregame_means_fall_back_only_to_previous_season(spark):
    rows = [(2018, 1, 1.0), (2018, 1, 3.0), (2018, 2, 8.0)]
    rows += [(2019, 1, None), (2019, 2, 7.0), (2019, 3, 0.0), (2021, 1, 5.0)]
    actual = with_pregame_means(
        create_small_df(spark, rows, "season int, week int, x double"), ["x"], "means"
    )
    assert collect_column(actual, "means", ["season", "week"]) == [
        [None],
        [None],
        [2],
        [4],
        [4],
        [7],
        [None],
    ]


def test_one_hot_distinguishes_literal_unk_from_null(spark, tmp_path):
    roofs_df = create_small_df(spark, [(1, "Unk"), (2, None)], "id int, roof string")
    levels_df = roofs_df.withColumn("roof", one_hot.level("roof"))
    encoded_df = one_hot.with_one_hot_columns(
        levels_df, ["roof"], one_hot.collect_one_hot_features(levels_df, ["roof"])
    )
    stored_df = write_table(encoded_df.drop("roof"), str(tmp_path / "flags"))
    assert [one_hot.column_to_feature_name(name) for name in stored_df.columns] == [
        "id",
        "roof_UNK",
        "roof_unk",
    ]
    assert sorted(stored_df.collect()) == [(1, 0, 1), (2, 1, 0)]


def test_packed_columns_round_trip_through_storage_with_prefix(spark, tmp_path):
    packed_col = packing.packed(
        "IF(id = 0, array(3D, NULL), NULL)", {"n": "bigint", "rate": "double"}
    )
    write_table(
        spark.range(2)
        .select("id", packed_col)
        .withColumnRenamed("packed", "home_packed"),
        str(tmp_path / "t"),
    )
    stored_df = read_table(spark, str(tmp_path / "t")).orderBy("id")
    assert packing.unpack_columns(stored_df).dtypes == [
        ("id", "bigint"),
        ("home_n", "bigint"),
        ("home_rate", "double"),
    ]
    for columns, expected in (
        (["id", "home_n", "home_rate"], [[0, 3, None], [1, None, None]]),
        (["home_rate", "absent", "home_n"], [[None, None, 3], [None, None, None]]),
    ):
        assert [
            row[0]
            for row in stored_df.select(
                packing.numeric_array(stored_df, columns)
            ).collect()
        ] == expected


def test_require_unique_reports_duplicate_keys(spark):
    with pytest.raises(DataCheckError, match="'id': 1"):
        require_unique(
            create_small_df(spark, [(1,), (1,), (2,)], "id int"), ["id"], "the table"
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 levels"):
        collect_bounded(spark.range(4), 3, "levels")
