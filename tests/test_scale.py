"""Scalability tests for cluster runs: scan pruning, a single shuffle of the plays and hot-key skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matchcast import runtime
from matchcast.features import plays, team_weeks
from matchcast.features.teams import canonicalize_team_codes
from matchcast.operators import one_hot
from matchcast.operators.lookups import find_hot_keys
from matchcast.operators.ranking import latest_per_key
from matchcast.queries.catalog import all_queries
from matchcast.sources.feeds import Feeds
from matchcast.streaming.sink import by_week
from tests.support import assert_same_rows, run_reference_sql, to_pandas


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_rate_measure_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    feeds = Feeds.declared(spark, sample_dir)
    plan = get_final_plan(
        team_weeks.compute_side_measures(
            feeds["plays"], feeds["team_aliases"], ["pass_epa_pp"]
        )
    )
    (scan,) = [line for line in plan.splitlines() if "plays.parquet" in line]
    assert "In(play_type, [pass,run])" in scan
    assert set(re.findall(r"(\w+):", scan.split("ReadSchema:")[1])) == {
        *plays.PLAY_KEY,
        *plays.PLAY_CONTEXT_COLUMNS,
        "play_type",
        "qb_kneel",
        "qb_spike",
        "two_point_attempt",
        "epa",
    }


def test_deduplication_and_play_timing_share_one_shuffle(spark, sample_dir):
    plan = get_final_plan(
        plays.get_scrimmage_plays(
            Feeds.declared(spark, sample_dir)["plays"], ["play_sec"]
        )
    )
    assert plan.count("Exchange") == 1
    assert "partial_collect_set" in plan.split("Exchange")[1]


def test_skewed_game_is_split_across_tasks_and_deduplicated(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids_with_duplicates = spark.range(90_000).selectExpr("IF(id < 60000, id, 0) AS n")
    plays_df = ids_with_duplicates.selectExpr(
        "'hot' AS game_id", "n * 30 AS play_id", "double(-n) AS game_seconds_remaining"
    )
    timed_df = plays.timed_plays(plays_df)
    by_partition = timed_df.groupBy(F.spark_partition_id())
    partition_stats = by_partition.agg(
        F.count("*").alias("n"), F.sum("play_sec").alias("seconds")
    ).collect()
    assert (
        sum(row.n for row in partition_stats),
        sum(row.seconds for row in partition_stats),
    ) == (60_000, 59_999)
    assert max(row.n for row in partition_stats) < 60_000 / 3


def test_skewed_game_is_split_across_write_tasks_within_its_week(spark):
    plays_df = spark.range(60_000).selectExpr(
        "'hot' AS game_id", "id * 30 AS play_id", "2020 AS season", "1 AS week"
    )
    repartitioned_df = by_week(
        plays.distinct_plays(plays_df), "game_id", F.col("play_block")
    )
    assert (
        repartitioned_df.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_in_game_metrics_scan_the_plays_once(spark, sample_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    assert (
        get_final_plan(
            all_queries()["in_game_probability_metrics"](spark, sample_dir)
        ).count("plays.parquet")
        == 1
    )


def test_long_format_one_hot_encoding_supports_high_cardinality(spark):
    encoded_df = one_hot.one_hot_encode_long(
        spark.range(3_000).selectExpr("id", "string(10000 + id) AS roof"),
        "id",
        ["roof"],
    )
    totals = encoded_df.selectExpr(
        "count(*)", "sum(flag)", "count_if(flag = 1 AND feature_no = id)"
    ).first()
    assert totals == (3_000**2, 3_000, 3_000)


def test_latest_per_key_applies_partial_group_limit_before_shuffle(spark):
    plan = get_final_plan(
        latest_per_key(
            spark.range(1_000).selectExpr("least(id, 3) AS key", "id"), ["key"], ["id"]
        )
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan.split("Exchange")[1])


@pytest.mark.parametrize(
    "name", ["team_week_counts", "qb_form", "attach_market_lines", "backfill_ids"]
)
def test_results_match_reference_without_auto_broadcast_or_partition_coalescing(
    spark, awkward_dir, set_conf, name
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(
        all_queries()[name](spark, awkward_dir), run_reference_sql(awkward_dir, name)
    )


def test_intermediate_tables_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(runtime.CHECKPOINT_DIR_CONF_KEY)
    assert all(
        shared_dir in path for path in runtime.written(spark.range(3)).inputFiles()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_get_shared_dir_raises_on_cluster_instead_of_using_local_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_CONF_KEY):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=mock_context))


def test_skewed_team_code_is_split_across_tasks_without_aqe_or_auto_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    codes_df = session.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN ' guest' WHEN 1 THEN string(id) END AS team"
    )
    aliases_df = session.range(100).selectExpr(
        "IF(id = 0, 'GUEST', string(id)) AS alias_abbr", "'X' AS team_abbr"
    )
    actual = to_pandas(
        canonicalize_team_codes(codes_df, aliases_df, "team").withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert actual.task.value_counts().max() < 30_000 / 4
    assert sorted(actual.id) == list(range(30_000))
    assert ((actual.team == "X").sum(), actual.team.isna().sum()) == (
        10_000 + 33,
        10_000,
    )


def test_find_hot_keys_returns_keys_exceeding_average_rows_per_task(spark):
    keys_df = spark.range(1_000).selectExpr(
        "CASE WHEN id < 500 THEN -1 WHEN id < 650 THEN -2 ELSE id END AS id"
    )
    assert find_hot_keys(keys_df, F.col("id"), 10) == {-1: 5, -2: 2}
    assert find_hot_keys(keys_df.limit(0), F.col("id"), 10) == {}
