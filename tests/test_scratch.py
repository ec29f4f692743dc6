"""Tests that jobs clean up their own intermediate tables without deleting any other data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchcast.plans import maintenance
from matchcast.plans.workflow import Workflow
from matchcast.runtime import (
    run_materialized_steps,
    run_concurrently,
    make_unique_path,
    scratch,
    written,
)
from matchcast.sources import files
from matchcast.sources.feeds import Feeds


@pytest.fixture
def leftovers(spark):
    """Yield a function that lists the intermediate tables remaining in the test's scratch directory."""
    with scratch(spark, "test"):
        scratch_dir = make_unique_path(spark, "unused").rpartition("/")[0]
        yield lambda: files.list_names(spark, scratch_dir)


def is_stored(table):
    return all(files.exists(table.sparkSession, path) for path in table.inputFiles())


def test_scratch_scope_deletes_only_tables_written_by_it_or_its_threads(spark):
    def write_small_table():
        return written(spark.range(3))

    preexisting_df = write_small_table()
    with scratch(spark, "outer"):
        outer_df = write_small_table()
        with scratch(spark, "inner"), ThreadPoolExecutor(1) as other_job_pool:
            inner_dfs = [
                write_small_table(),
                *run_concurrently(spark, write_small_table, write_small_table),
            ]
            other_job_df = other_job_pool.submit(write_small_table).result()
        assert is_stored(outer_df) and not any(map(is_stored, inner_dfs))
    assert not is_stored(outer_df) and all(
        map(is_stored, [preexisting_df, other_job_df, write_small_table()])
    )


def test_materialized_steps_retain_at_most_two_results_and_keep_source_and_output(
    spark, leftovers, tmp_path
):
    def step(table):
        result_counts.append(sum(name.startswith("result") for name in leftovers()))
        return written(table.selectExpr("id + 1 AS id"))

    spark.range(3).write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source"))
    result_counts = []
    assert sorted(
        row.id for row in run_materialized_steps(source_df, [step] * 4).collect()
    ) == [4, 5, 6]
    assert (
        result_counts == [1, 2, 2, 2] and len(leftovers()) == 1 and is_stored(source_df)
    )
    assert run_materialized_steps(source_df, []) is source_df


def test_materialized_steps_clean_up_on_failure(spark, leftovers):
    def failing_step(table):
        written(table)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_materialized_steps(spark.range(3), [written, failing_step])
    assert leftovers() == []


def test_stages_and_merges_clean_up_intermediate_tables_and_keep_outputs(
    spark, leftovers, awkward_dir, tmp_path
):
    feeds = Feeds(spark, awkward_dir)
    path = str(tmp_path / "schedules")
    games = Workflow(feeds, str(tmp_path / "run")).result("games_core")
    maintenance.store_schedules(feeds["schedules"].filter("season = 2025"), path)
    merged_df = maintenance.merge_schedule_updates(feeds["schedule_updates"], path)
    assert leftovers() == [] and games.count() > 0 and merged_df.count() > 0
