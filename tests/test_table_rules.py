"""Tests for data quality rules evaluated during a write, and the schema metadata that preserves CSV column types."""

import datetime as dt

import pytest

from matchcast.operators.checks import DataCheckError, DataCheckRule, write_with_checks
from matchcast.plans import features
from matchcast.plans.workflow import Workflow
from matchcast.runtime import create_small_df, written
from matchcast.sources.feeds import Feeds
from matchcast.sources.tables import read_table, write_table
from tests.support import make_game, write_feeds
from tests.work import measured

RULES = [
    DataCheckRule("id < 0", "ids are negative"),
    DataCheckRule("id > 99", "ids are too large"),
]


def test_rules_add_no_spark_jobs_and_report_all_violations(spark):
    with measured(spark) as baseline_metrics:
        written(spark.range(100))
    with measured(spark) as checked_metrics:
        written_df = write_with_checks(spark.range(100), RULES)
    assert checked_metrics.jobs == baseline_metrics.jobs and written_df.count() == 100
    with pytest.raises(
        DataCheckError,
        match=r"ids are negative \(2 rows\); ids are too large \(3 rows\)",
    ):
        write_with_checks(spark.range(-2, 103), RULES)


def test_empty_table_passes_all_rules(spark):
    assert write_with_checks(spark.range(0), RULES).isEmpty()
    assert write_with_checks(
        spark.range(5).filter("id > 7").distinct(),
        RULES,
        lambda df: written(df.distinct()),
    ).isEmpty()


def test_rule_violation_prevents_publishing(spark, tmp_path):
    feeds = Feeds(
        spark,
        write_feeds(
            tmp_path / "feeds",
            schedules=[make_game("odd", home_score=1.0, away_score=0.0)],
        ),
    )
    existing_df = write_table(spark.range(1), str(tmp_path / "games"))
    workflow = Workflow(feeds, str(tmp_path / "run"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            features, "GAME_RULES", [DataCheckRule("game_id = 'odd'", "a game is odd")]
        )
        with pytest.raises(DataCheckError, match="a game is odd"):
            features.write_games_core(
                feeds, str(tmp_path / "games"), str(tmp_path / "vocabularies")
            )
        with pytest.raises(DataCheckError, match="a game is odd"):
            workflow.run("games_core")
    assert (
        existing_df.collect() == [(0,)]
        and not (tmp_path / "vocabularies").exists()
        and not workflow.receipt("games_core")
    )


def test_csv_table_preserves_schema_and_reads_in_one_splittable_scan(
    spark, tmp_path, set_conf
):
    path = str(tmp_path / "t.csv")
    rows = [(f"{n:03}", n, float(n), dt.date(2020, 1, 1), "") for n in range(900)]
    source_df = create_small_df(
        spark, rows, "id string, n bigint, x double, day date, note string"
    )
    write_table(source_df.coalesce(1), path)
    set_conf("spark.sql.files.maxPartitionBytes", "8k")
    with measured(spark) as metrics:
        actual = read_table(spark, path)
        assert sorted(actual.collect()) == rows
    assert (
        actual.dtypes == source_df.dtypes
        and metrics.jobs == 1
        and actual.rdd.getNumPartitions() > 1
    )


@pytest.mark.parametrize("notes", [["two\nlines", None], []])
def test_multiline_or_empty_csv_table_round_trips(spark, tmp_path, notes):
    rows = list(enumerate(notes))
    write_table(
        create_small_df(spark, rows, "id int, note string"), str(tmp_path / "t.csv")
    )
    assert sorted(read_table(spark, str(tmp_path / "t.csv")).collect()) == rows
