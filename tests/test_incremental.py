"""Tests for incremental processing: a run scans the plays once, and a correction recomputes only the affected data."""

import datetime as dt
import json
from dataclasses import replace
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from matchcast.operators.packing import unpack_columns
from matchcast.plans import features
from matchcast.plans.workflow import Workflow
from matchcast.runtime import written
from matchcast.sources.feeds import Feeds
from matchcast.sources.seasons import SeasonChanges, SeasonWriter, find_changed_seasons
from matchcast.sources.tables import read_table
from tests.support import feed, make_game, make_play, to_pandas, write_feeds


def make_play_updates(spark, plays, day=1):
    pulled_at = dt.datetime(2025, 11, day, tzinfo=dt.timezone.utc)
    return feed(
        spark,
        "play_updates",
        [row | {"update_id": n, "pulled_at": pulled_at} for n, row in enumerate(plays)],
    )


def test_correction_that_changes_feed_conventions_recomputes_all_seasons(
    spark, tmp_path
):
    plays = [
        make_play(1, game_id=str(season), season=season, score_differential=0.0)
        for season in (2020, 2021)
    ]
    workflow = Workflow(
        Feeds(spark, write_feeds(tmp_path / "feeds", plays=plays)),
        str(tmp_path / "run"),
    )
    assert workflow.result("weekly_measures").where("close_cnt = 1").count() == 2
    workflow.corrections.add(make_play_updates(spark, [plays[1] | {"wp": 0.95}]))
    assert workflow.result("weekly_measures").where("close_cnt = 1").isEmpty()


def test_workflow_supports_high_cardinality_venue_columns_when_configured(
    spark, tmp_path
):
    games = [
        make_game(
            str(n), home=f"T{n}", roof=f"roof {n}", home_score=1.0, away_score=0.0
        )
        for n in range(3_000)
    ]
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", schedules=games))
    options = {"max_venue_columns": 3_001}
    workflow = Workflow(feeds, str(tmp_path / "run"), **options).run("games_core")
    games_table = pq.read_table(workflow.path("games_core"))
    assert sum(name.startswith("roof_") for name in games_table.column_names) == 3_000
    assert games_table.filter(games_table["roof_roof 77"].cast("bool"))[
        "game_id"
    ].to_pylist() == ["77"]
    assert Workflow.load(spark, workflow.base).max_venue_columns == 3_001


def test_incremental_writes_add_and_clear_partitions_without_chaining_references(
    spark, tmp_path
):
    def make_games_df(*rows):
        return spark.createDataFrame(list(rows), "game_id string, season int")

    v1_path, v2_path, v3_path = (str(tmp_path / name) for name in "abc")
    old_df = SeasonWriter()(
        make_games_df(("x", 2020), ("y", 2021), ("z", 2022)), v1_path
    )
    SeasonWriter(change=SeasonChanges(v1_path, [2021, 2023]))(
        make_games_df(("ignored", 2020), ("new", 2023)), v2_path
    )
    new_df = SeasonWriter(change=SeasonChanges(v2_path, [2022]))(
        make_games_df(("z2", 2022)), v3_path
    )
    assert sorted(read_table(spark, v3_path).collect()) == [
        ("new", 2023),
        ("x", 2020),
        ("z2", 2022),
    ]
    assert json.loads(Path(v3_path, "_LAYOUT.json").read_text())["kept"] == {
        "a": ["season=2020"],
        "b": ["season=2023"],
    }
    assert (
        find_changed_seasons(old_df, new_df) == [2021, 2022, 2023]
        and find_changed_seasons(old_df, new_df.drop("game_id")) is None
    )
