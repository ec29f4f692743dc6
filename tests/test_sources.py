import csv
import json
import re

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchcast.operators.checks import DataCheckError, require_unique
from matchcast.operators.columns import MissingColumnsError
from matchcast.runtime import create_small_df
from matchcast.sources import versioned
from matchcast.sources.feeds import Feeds, conform_to_schema
from matchcast.sources.injury_files import (
    COLUMNS,
    get_file_statuses,
    parse_injury_files,
)
from matchcast.sources.schemas import INJURIES
from matchcast.sources.sheets import write_weekly_sheets
from matchcast.sources.tables import read_table, write_table
from matchcast.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    collect_column,
    feed,
    make_game,
    make_play,
    read_feed,
    read_sheets,
)


def test_feed_round_trips_through_csv(spark, awkward_dir, tmp_path):
    schedules = Feeds(spark, awkward_dir)["schedules"]
    write_table(
        schedules.select(sorted(schedules.columns)), str(tmp_path / "schedules.csv")
    )
    assert_same_rows(Feeds(spark, str(tmp_path))["schedules"], schedules)


def test_tolerates_schema_drift_and_missing_season_files(spark, tmp_path, caplog):
    key_header = "game_id,season,week,game_type,home_team,away_team"
    for name, header, row in (
        (
            "a",
            "start_time,home_points,home_rest",
            "a,2019,1,REG,A,B,2019-09-08 13:00:00,n/a,7.0",
        ),
        (
            "b",
            "start_time,game_date,home_score",
            "b,2020,1,REG,A,B,ignored,2020-09-13,NaN",
        ),
    ):
        (tmp_path / f"{name}.csv").write_text(f"{key_header},{header}\n{row}\n")
    paths = {"schedules": [str(tmp_path / f"{name}.csv") for name in "abc"]}
    actual = Feeds(spark, str(tmp_path), paths=paths)["schedules"].select(
        "gameday", "home_score", "home_rest"
    )
    assert sorted(actual.collect()) == [
        ("2019-09-08", None, 7),
        ("2020-09-13", None, None),
    ]
    assert "c.csv: it is not available" in caplog.text


def test_gameday_is_utc_date_of_start_timestamp(spark):
    schedules = feed(spark, "schedules", [make_game("a")]).selectExpr(
        "* EXCEPT (gameday)", "TIMESTAMP '2020-09-14T00:20:00Z' AS start_time"
    )
    assert conform_to_schema(schedules, "schedules").first().gameday == "2020-09-14"


def test_dates_per_row_uses_first_valid_date_column(spark, tmp_path):
    dates = {
        "a": "2020-09-01,2020-09-02,",
        "b": "TBD,2020-09-02,",
        "c": ",2020-02-30,2020-09-03 20:15:00",
        "d": ",,",
    }
    header = "game_id,season,week,game_type,home_team,away_team,game_date,gameday,start_time\n"
    (tmp_path / "schedules.csv").write_text(
        header + "".join(f"{g},2020,1,REG,A,B,{d}\n" for g, d in dates.items())
    )
    schedules = Feeds(spark, str(tmp_path), dates_per_row=True, multi_line_csv=False)[
        "schedules"
    ]
    assert collect_column(schedules, "gameday", "game_id") == [
        "2020-09-01",
        "2020-09-02",
        "2020-09-03",
        None,
    ]


def test_feeds_cache_file_listing_and_report_versions(spark, tmp_path):
    feeds_dir = tmp_path / "with space"
    feed(spark, "plays", [make_play(1)]).write.parquet(str(feeds_dir / "plays"))
    feeds = Feeds(spark, str(feeds_dir))
    versions = feeds.versions(["plays", "injuries"])
    feed(spark, "plays", [make_play(2)]).write.mode("append").parquet(
        str(feeds_dir / "plays")
    )
    assert (
        feeds.with_path("teams", "elsewhere")["plays"].count() == 1
        and feeds.versions(versions) == versions
    )
    assert (
        versions["injuries"] == "unavailable"
        and Feeds(spark, str(feeds_dir)).versions(versions) != versions
    )


def test_error_lists_missing_required_columns(spark, tmp_path):
    write_table(
        feed(spark, "plays", [make_play(1)]).drop("epa", "pass", "motion"),
        str(tmp_path / "plays"),
    )
    with pytest.raises(
        MissingColumnsError, match="plays is missing required columns: epa, pass$"
    ):
        Feeds(spark, str(tmp_path)).read("plays", required=["pass"])


def test_sheets_are_sorted_overwritten_and_header_only_when_empty(spark, tmp_path):
    rows = [
        ("a", 2020, 1, 0.1),
        ('b, "x"', 2020, 1, 0.9),
        ("c", 2020, 2, 0.5),
        ("d", 2020, 3, 0.5),
    ]
    games = create_small_df(
        spark, rows, "game_id string, season int, week int, edge double"
    )
    write_weekly_sheets(games, str(tmp_path), games.columns, F.col("edge"))
    rerun_df = games.where("week < 3")
    write_weekly_sheets(
        rerun_df.where("week = 1"),
        str(tmp_path),
        games.columns,
        F.col("edge"),
        weeks=rerun_df,
    )
    sheets = read_sheets(tmp_path)
    assert {week: list(sheet.game_id) for week, sheet in sheets.items()} == {
        "2020_wk01": ['b, "x"', "a"],
        "2020_wk02": [],
        "2020_wk03": ["d"],
    }
    assert all(list(sheet.columns) == games.columns for sheet in sheets.values())


def test_week_spanning_multiple_partitions_writes_one_sorted_file(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    games = spark.range(0, 50_010, 1, 7).selectExpr(
        "string(id) game_id", "2020 season", "int(1 + id div 50000) week"
    )
    write_weekly_sheets(games, str(tmp_path), games.columns, F.expr("int(game_id)"))
    assert list(read_sheets(tmp_path)["2020_wk01"].game_id) == list(
        range(49_999, -1, -1)
    )


def make_keyed_df(spark, *rows):
    return create_small_df(spark, rows, "season int, id int, value string")


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "season")
    table.overwrite(
        make_keyed_df(spark, (2019, 1, "old"), (2020, 2, "old"), (2020, 3, "old"))
    )
    folders_before = table.folders
    table.upsert(make_keyed_df(spark, (2020, 2, "new"), (2021, 4, "new")), ["id"])
    assert (
        table.folders["2019"] == folders_before["2019"]
        and table.folders["2020"] != folders_before["2020"]
    )
    assert collect_column(read_table(spark, str(tmp_path)), "value", "id") == [
        "old",
        "new",
        "old",
        "new",
    ]
    assert table.superseded_folders() == [f"{tmp_path}/{folders_before['2020'][0]}"]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.overwrite(spark.range(4))
    with pytest.raises(PySparkException, match="stopped"):
        table.overwrite(
            table.read().selectExpr("IF(id = 3, raise_error('stopped'), -id) AS id")
        )
    assert collect_column(read_table(spark, str(tmp_path)), "id", "id") == [0, 1, 2, 3]
    assert len(table.superseded_folders()) == 1


def test_failed_data_check_prevents_commit(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "season")
    table.overwrite(make_keyed_df(spark, (2020, 1, "old")))
    duplicates_df = make_keyed_df(spark, (2020, 1, "new"), (2020, 1, "new"))
    with pytest.raises(DataCheckError):
        table.replace_partitions(
            duplicates_df,
            ["2020"],
            check=lambda df: require_unique(df, ["id"], "the table"),
        )
    assert collect_column(read_table(spark, str(tmp_path)), "value", "id") == ["old"]


def test_stale_writer_is_rejected(spark, tmp_path):
    writer = VersionedTable(spark, tmp_path)
    stale_writer = VersionedTable(spark, tmp_path)
    writer.overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite(spark.range(2))


def test_insert_missing_skips_existing_keys_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    table = VersionedTable(spark, tmp_path, "season")
    for n in range(3):
        table.insert_missing(
            make_keyed_df(spark, (2020, n, "first"), (2020, n + 1, "early")), ["id"]
        )
    assert collect_column(table.read(), "value", "id") == [
        "first",
        "early",
        "early",
        "early",
    ]
    assert len(table.folders["2020"]) == 1


# Synthetic CSV files, deliberately malformed.
INJURY_FILES = [
    None,
    "",
    "season,week,team\n",
    "season,team\n2020,A\n",
    '\r\n"year",season,week,club_code,pos\r\n1999,2020, 3 ,a\r\n\r\n2020,,x,"A,""B""",QB,extra\r\n   \n,,,,\n',
    'week,season,team,player_name\n1234567890,+1,"",""""\n01,2020,A,"'
    + 'long ""name"", ' * 20_000
    + '"',
]


def parse_with_csv_module(file_id, content):
    header, *records = list(
        csv.reader(line for line in re.split(r"\r?\n", content or "") if line)
    ) or [[]]
    col_index = {
        name: next(
            (header.index(n) for n in INJURIES.names_for(name) if n in header), None
        )
        for name in COLUMNS
    }
    for line_no, record in enumerate(
        (
            records
            if None not in (col_index["season"], col_index["week"], col_index["team"])
            else []
        ),
        start=1,
    ):
        season, week, *text_fields = (
            dict(enumerate(record)).get(col_index[name]) or None for name in COLUMNS
        )
        int_fields = [
            int(value) if re.fullmatch(r"\s*[0-9]{1,9}\s*", value or "") else None
            for value in (season, week)
        ]
        yield file_id, line_no, *int_fields, *text_fields


def test_injury_file_parsing_matches_csv_module(spark, sample_dir):
    csv.field_size_limit(1_000_000)
    synthetic_files = [
        {"file_id": n, "file_name": f"{n}.csv", "content": text}
        for n, text in enumerate(INJURY_FILES)
    ]
    all_files = synthetic_files + read_feed(sample_dir, "injury_files")
    expected = [
        row
        for file in all_files
        for row in parse_with_csv_module(file["file_id"], file["content"])
    ]
    assert sorted(
        parse_injury_files(feed(spark, "injury_files", all_files)).collect()
    ) == sorted(expected)
    statuses = collect_column(
        get_file_statuses(feed(spark, "injury_files", synthetic_files)),
        "status",
        "file_id",
    )
    assert statuses == [
        "unavailable",
        "empty",
        "usable",
        "no_key_columns",
        "usable",
        "usable",
    ]


# Synthetic API response bodies and their expected status. Most are deliberately malformed.
API_RESPONSES = {
    ' [ {"id": "a\\u00e9", "extra": {"x": [1]}, "home_team": null} ]\n': "ok",
    '[{}, {"bookmakers": [null, {"markets": [{"outcomes": [{"price": 1e2, "point": -0.5}]}]}]}]': "ok",
    "[]": "empty",
    **dict.fromkeys(
        [None, "", "null", "{}", '{"id": "a"}', '[{"id": "a"}'], "bad_body"
    ),
    **dict.fromkeys(["[] x", "[]]", "[],[]", "[]]}"], "bad_body"),
    **dict.fromkeys(
        ["[1]", "[null]", "[[]]", "[{},]", "[{'id': 'a'}]", '[{"x": NaN}]', "<html>"],
        "bad_body",
    ),
    **dict.fromkeys(
        [
            '[{"id": 5}]',
            '[{"home_team": {}}]',
            '[{"bookmakers": {}}]',
            '[{"bookmakers": ""}]',
        ],
        "bad_body",
    ),
    '[{"bookmakers": [{"markets": [{"outcomes": [{"price": "NaN"}]}]}]}]': "bad_body",
    '[{"bookmakers": [{"markets": [{"outcomes": [{"name": true}]}]}]}]': "bad_body",
    '[{"bookmakers": [{"markets": [7]}]}]': "bad_body",
}
