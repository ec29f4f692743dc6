"""End-to-end workflow tests, from feeds to picks: persisted outputs, served results and restart behaviour."""

import datetime as dt
import re
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from matchcast import cli
from matchcast.config import SeasonSplit
from matchcast.operators.checks import DataCheckError
from matchcast.operators.packing import unpack_columns
from matchcast.plans.workflow import STAGES, Workflow
from matchcast.sources.feeds import Feeds
from matchcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    feed,
    run_reference_sql,
    to_pandas,
    write_feeds,
)


def test_concurrent_feed_rewrite_fails_run_and_is_reread_on_retry(
    spark, awkward, tmp_path
):
    class FeedRewritingWorkflow(Workflow):
        def write(self, stage, path):
            super().write(stage, path)
            write_feeds(tmp_path / "feeds", injuries=awkward["injuries"][:1])

    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", injuries=awkward["injuries"]))
    with pytest.raises(
        DataCheckError, match="feeds changed while they were being read"
    ):
        FeedRewritingWorkflow(feeds, str(tmp_path)).run("injury_counts")
    assert Workflow(feeds, str(tmp_path)).result("injury_counts").count() <= 1


def test_cli_lists_queries_and_writes_results(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "label_counts" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "label_counts",
            "--feeds",
            awkward_dir,
            "--out",
            str(tmp_path / "labels.csv"),
        ]
    )
    assert_same_rows(
        read_table(spark, str(tmp_path / "labels.csv")),
        run_reference_sql(awkward_dir, "label_counts"),
    )
