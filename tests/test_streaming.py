"""Streaming recovery tests: each job reads out-of-order files, crashes mid-batch and must match the batch result."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from matchcast.features.teams import canonicalize_game_teams
from matchcast.market.blend import DEFAULT_BLEND
from matchcast.queries.common import forecast_games
from matchcast.queries.sql import build_equivalent_sql
from matchcast.sources.feeds import Feeds
from matchcast.sources.versioned import VersionedTable
from matchcast.streaming import injuries, odds, plays
from matchcast.streaming.sink import Sink
from tests.support import make_arrow_feed, assert_same_rows, run_sql


class StreamingJobSpec(NamedTuple):
    feed: str
    table: str
    start: Callable


class StreamingJobResult(NamedTuple):
    """The final table, and its partition folders before and after a last micro-batch containing one duplicate row."""

    table: DataFrame
    folders: tuple[dict, dict]


def with_aliases(job):
    return lambda stream, feeds, sink: job(stream, feeds["team_aliases"], sink)


def edge_alerts(stream, feeds, sink):
    games = canonicalize_game_teams(forecast_games(feeds), feeds["team_aliases"])
    return odds.emit_edge_alerts(stream, games, feeds["teams"], DEFAULT_BLEND, sink)


JOBS = {
    "landing": StreamingJobSpec(
        "plays", "plays", lambda stream, _, sink: plays.ingest_plays(stream, sink)
    ),
    "stream_team_week_totals": StreamingJobSpec(
        "plays", "team_weeks", with_aliases(plays.keep_team_week_totals)
    ),
    "stream_live_scores": StreamingJobSpec(
        "plays",
        "scoreboard",
        lambda stream, _, sink: plays.maintain_scoreboard(stream, sink),
    ),
    "stream_team_tempo": StreamingJobSpec(
        "plays", "tempo", with_aliases(plays.keep_game_tempo)
    ),
    "stream_injury_board": StreamingJobSpec(
        "injuries", "board", with_aliases(injuries.keep_injury_board)
    ),
    "stream_latest_odds": StreamingJobSpec(
        "odds_events",
        "lines",
        lambda stream, _, sink: odds.maintain_latest_odds(stream, sink),
    ),
    "stream_edge_alerts": StreamingJobSpec("odds_events", "alerts", edge_alerts),
}
SUMMARY_JOBS = [
    name for name, job in JOBS.items() if job.table not in ("plays", "alerts")
]
DEFAULT_ROW = {
    "play_type": "pass",
    "posteam": "AA",
    "team": "AA",
    "gsis_id": "p1",
} | dict.fromkeys(("qb_kneel", "qb_spike", "two_point_attempt"), 0)


class CrashingSink(Sink):
    """Sink that fails after writing the second micro-batch but before Spark commits it, so a restart replays it."""

    def start(self, stream, apply):
        batch_results = []

        def apply_then_crash(batch_df):
            batch_results.append(apply(batch_df))
            if len(batch_results) == 2:
                raise InterruptedError("stopped by the test")

        return super().start(stream, apply_then_crash)


@pytest.fixture(scope="module")
def tables(request, spark, awkward, awkward_dir, tmp_path_factory):
    def run_with_restart(job, work_dir):
        def write_input_files(*parts):
            for part in parts:
                arrow_table = make_arrow_feed(job.feed, awkward[job.feed][part::3])
                pq.write_table(arrow_table, work_dir / "arriving" / f"{part}.parquet")

        def process_available(sink):
            job.start(
                feeds.stream(job.feed, files_per_batch=1), feeds, sink
            ).awaitTermination()
            return sink.read(job.table)

        (work_dir / "arriving").mkdir()
        feeds = Feeds(spark, awkward_dir, paths={job.feed: str(work_dir / "arriving")})
        write_input_files(0, 1)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            process_available(CrashingSink(spark, str(work_dir / "job")))
        write_input_files(2)
        sink = Sink(spark, str(work_dir / "job"))
        process_available(sink)
        folders_before = VersionedTable(spark, f"{sink.folder}/{job.table}").folders
        duplicate_row = next(
            row
            for row in awkward[job.feed]
            if all(row.get(k, v) == v for k, v in DEFAULT_ROW.items())
        )
        pq.write_table(
            make_arrow_feed(job.feed, [duplicate_row]),
            work_dir / "arriving" / "repeat.parquet",
        )
        return StreamingJobResult(
            process_available(sink),
            (
                folders_before,
                VersionedTable(spark, f"{sink.folder}/{job.table}").folders,
            ),
        )

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            name: pool.submit(
                run_with_restart, JOBS[name], tmp_path_factory.mktemp(name)
            )
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_without_data_loss_or_duplicates(tables, awkward_dir, name):
    expected = run_sql(
        awkward_dir,
        (
            "SELECT DISTINCT * FROM plays"
            if name == "landing"
            else build_equivalent_sql(name)
        ),
    )
    assert_same_rows(tables[name].result().table.select(*expected.columns), expected)


@pytest.mark.parametrize("name", SUMMARY_JOBS)
def test_micro_batch_rewrites_only_affected_partition(tables, name):
    before, after = tables[name].result().folders
    assert (
        len(before) > 1
        and sum(before[partition] != after[partition] for partition in after) == 1
    )
