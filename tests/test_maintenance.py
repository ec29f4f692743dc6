import datetime as dt

import pytest

from matchcast.features.games import BETTING_LINE_COLUMNS
from matchcast.operators.checks import require_unique
from matchcast.plans import maintenance
from matchcast.sources.feeds import Feeds
from matchcast.sources.tables import read_table, write_table
from matchcast.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    collect_column,
    feed,
    make_game,
    make_play,
    run_reference_sql,
    to_pandas,
)
from tests.work import unreadable

TODAY = dt.date(2025, 11, 5)


def make_overlapping_batches(spark, feed_name, rows):
    """Return three overlapping, out-of-order batches, where the last is a replay of the first."""
    split_index = len(rows) // 3
    return [
        feed(spark, feed_name, batch)
        for batch in (rows[:split_index], rows[split_index - 5 :], rows[:split_index])
    ]


def test_repair_labels_updates_in_place_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "games")
    games = [
        make_game("a", home_score=3.0, away_score=3.0),
        make_game("b", home_score=7.0),
        make_game("c", home_score=0.0, away_score=2.0),
    ]
    unversioned_df = write_table(
        feed(spark, "schedules", games).selectExpr("*", "0D AS y_home"),
        str(tmp_path / "plain"),
    )
    with pytest.raises(FileNotFoundError, match="make one with store_games"):
        maintenance.repair_labels(spark, str(tmp_path / "plain"))
    with pytest.raises(FileExistsError, match="holds plain files"):
        maintenance.store_games(unversioned_df, str(tmp_path / "plain"))
    maintenance.store_games(unversioned_df, path)
    first_run = to_pandas(maintenance.repair_labels(spark, path))
    assert collect_column(read_table(spark, path), "y_home", "game_id") == [
        0.5,
        None,
        0,
    ]
    assert_same_rows(
        first_run.drop(columns=["y_home", "margin", "total_points"]),
        feed(spark, "schedules", games),
    )
    assert_same_rows(maintenance.repair_labels(spark, path), first_run)


def test_merge_market_lines_is_idempotent_and_keeps_lines_during_feed_outage(
    spark, awkward_dir, tmp_path
):
    feeds = Feeds(spark, awkward_dir)
    path = str(tmp_path / "games")
    maintenance.store_games(
        feeds["schedules"].selectExpr("game_id", "99D AS total_line"), path
    )
    first_run = to_pandas(maintenance.merge_market_lines(feeds, path, TODAY))
    expected = run_reference_sql(awkward_dir, "attach_market_lines")
    missing_total = expected.game_id.isin(
        collect_column(
            feeds["schedules"].where("total_line IS NULL"), "game_id", "game_id"
        )
    )
    expected["n_filled"] -= (missing_total & expected.total_line.notna()).astype(int)
    assert_same_rows(first_run, expected.assign(total_line=99.0))
    assert first_run.n_filled.sum() > 0
    for rerun_feeds in (feeds, feeds.with_path("odds_events", "/no/such/feed")):
        assert_same_rows(
            maintenance.merge_market_lines(rerun_feeds, path, TODAY), first_run
        )


def test_merge_market_lines_fills_nothing_when_no_lines_are_missing(
    spark, awkward_dir, tmp_path
):
    feeds = Feeds(spark, awkward_dir)
    maintenance.store_games(
        feeds["schedules"].fillna(1.0, BETTING_LINE_COLUMNS), str(tmp_path)
    )
    assert set(
        collect_column(
            maintenance.merge_market_lines(feeds, str(tmp_path), TODAY),
            "n_filled",
            "game_id",
        )
    ) == {0}


def test_merge_market_lines_uses_schedule_lines_when_odds_feed_is_missing(
    spark, awkward_dir, tmp_path
):
    feeds = Feeds(spark, awkward_dir, paths={"odds_events": "/no/such/feed"})
    maintenance.store_games(feeds["schedules"].select("game_id"), str(tmp_path))
    merged_df = maintenance.merge_market_lines(feeds, str(tmp_path), TODAY)
    assert_same_rows(
        merged_df.select("game_id", *BETTING_LINE_COLUMNS),
        feeds["schedules"].select("game_id", *BETTING_LINE_COLUMNS),
    )


def make_schedule_update(spark, update_id, game_id, **columns):
    pulled_at = dt.datetime(2025, 1, update_id, tzinfo=dt.timezone.utc)
    return feed(
        spark,
        "schedule_updates",
        [make_game(game_id, update_id=update_id, pulled_at=pulled_at, **columns)],
    )


def test_postponed_game_reads_and_rewrites_only_old_and_new_week_partitions(
    spark, tmp_path
):
    games = [
        make_game(f"g{week}", season=2020, week=week, total_line=40.0)
        for week in (1, 2, 3, 4)
    ]
    maintenance.store_schedules(feed(spark, "schedules", games), str(tmp_path))
    before = VersionedTable(spark, tmp_path).folders
    unaffected_files = [
        file
        for week in ("202001", "202004")
        for file in (tmp_path / before[week][0]).glob("*.parquet")
    ]
    with unreadable(unaffected_files):
        for update_id, week in ((2, 3), (3, 3), (1, 2)):
            update_df = make_schedule_update(
                spark,
                update_id,
                "g2",
                season=2020,
                week=week,
                total_line=50.0,
                spread_line=-3.0,
            )
            merged_df = maintenance.merge_schedule_updates(update_df, str(tmp_path))
    after = VersionedTable(spark, tmp_path).folders
    assert {week for week in before if after.get(week) != before[week]} == {
        "202002",
        "202003",
    }
    postponed_df = merged_df.where("game_id = 'g2'").select(
        "week", "update_id", "total_line", "spread_line"
    )
    assert merged_df.count() == 4 and postponed_df.collect() == [(3, 3, 40.0, -3.0)]


def test_rerun_completes_merge_interrupted_after_recording_new_week(
    spark, tmp_path, monkeypatch
):
    def fail_on_target_table(df, keys, path):
        if path == str(tmp_path):
            raise InterruptedError
        require_unique(df, keys, path)

    maintenance.store_schedules(
        feed(spark, "schedules", [make_game("a", week=1)]), str(tmp_path)
    )
    updates_df = make_schedule_update(spark, 1, "a", week=2).union(
        make_schedule_update(spark, 2, "new", week=5)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintenance, "require_unique", fail_on_target_table)
        maintenance.merge_schedule_updates(updates_df, str(tmp_path))
    assert collect_column(read_table(spark, str(tmp_path)), "week", "game_id") == [1]
    assert collect_column(
        maintenance.merge_schedule_updates(updates_df, str(tmp_path)), "week", "game_id"
    ) == [2, 5]


def test_play_updates_upsert_whole_rows_without_rewriting_other_seasons(
    spark, awkward, awkward_dir, tmp_path
):
    maintenance.store_plays(Feeds(spark, awkward_dir)["plays"], str(tmp_path))
    versions = [VersionedTable(spark, tmp_path).folders]
    for batch in make_overlapping_batches(
        spark, "play_updates", awkward["play_updates"]
    ):
        merged_df = maintenance.merge_play_updates(batch, str(tmp_path))
        versions.append(VersionedTable(spark, tmp_path).folders)
    assert_same_rows(
        merged_df.fillna({"first_load": False}),
        run_reference_sql(awkward_dir, "corrected_plays"),
    )
    rewritten_seasons = {
        week[:4]
        for week, folders in versions[-1].items()
        if versions[0].get(week) != folders
    }
    assert (
        "2017" in {week[:4] for week in versions[0]} - rewritten_seasons
        and "2025" in rewritten_seasons
    )
    assert versions[-2] == versions[-1]


def test_play_correction_moves_row_and_touches_only_affected_week_partitions(
    spark, tmp_path
):
    def make_play_update(update_id, **columns):
        pulled_at = dt.datetime(2025, 1, update_id, tzinfo=dt.timezone.utc)
        return feed(
            spark,
            "play_updates",
            [
                make_play(
                    1, game_id="g2", update_id=update_id, pulled_at=pulled_at, **columns
                )
            ],
        )

    plays = [
        make_play(n, game_id=f"g{week}", week=week)
        for week in (1, 2, 3, 4)
        for n in (1, 2)
    ]
    maintenance.store_plays(feed(spark, "plays", plays), str(tmp_path))
    before = VersionedTable(spark, tmp_path).folders
    unaffected_files = [
        file
        for week in ("202001", "202004")
        for file in (tmp_path / before[week][0]).glob("*.parquet")
    ]
    with unreadable(unaffected_files):
        for batch in (
            make_play_update(2, week=3, epa=1.0),
            make_play_update(3, week=3, epa=2.0),
            make_play_update(1, week=2, epa=9.0),
        ):
            merged_df = maintenance.merge_play_updates(batch, str(tmp_path))
    after = VersionedTable(spark, tmp_path).folders
    assert {week for week in after if after[week] != before[week]} == {
        "202002",
        "202003",
    }
    assert merged_df.count() == 8 and merged_df.where("epa IS NOT NULL").select(
        "week", "epa"
    ).collect() == [(3, 2.0)]
