"""Tests for the joint solver, the full-feature win model and model bundle publishing."""

import logging
import math
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from matchcast.market.blend import DEFAULT_BLEND
from matchcast.models import paired
from matchcast.models.bundle import Bundle
from matchcast.models.paired import Design, PairedModels, Problem
from matchcast.models.roster import UNKNOWN_SLOT, Roster
from matchcast.models.scaling import Scaler
from matchcast.operators.packing import unpack_columns
from matchcast.plans import features
from matchcast.runtime import checkpoint_to_shared_dir, written
from matchcast.sources.feeds import Feeds
from tests.support import feed, make_game, to_pandas
from tests.work import measured


def test_slots_are_contiguous_and_unseen_tokens_map_to_unknown_slot(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    games = feed(
        spark,
        "schedules",
        [
            make_game(str(n), home=f"T{n}", away="GUEST", home_coach="GUEST")
            for n in range(30)
        ],
    )
    roster = Roster.of(games)
    roster_pdf = to_pandas(roster.table).set_index(["domain", "token"])
    assert (
        sorted(roster_pdf.slot) == list(range(1, roster.n_slots))
        and roster.n_slots == 33
    )
    actual = roster.with_slots(
        feed(
            spark,
            "schedules",
            [make_game("x", home="T3", away="?", away_coach="GUEST")],
        )
    ).first()
    assert actual.slots == [
        roster_pdf.slot["team", "T3"],
        *[UNKNOWN_SLOT] * 4,
        roster_pdf.slot["coach", "GUEST"],
    ]


def make_folds(spark, n_folds):
    """Return games between 40 entities and one untrained model per fold, each holding out different games."""
    df = spark.range(0, 2_000, 1, 4).selectExpr(
        "array(sin(id), cos(3 * id)) AS features",
        "array(1 + id % 40, 1 + id % 37, 0L, 0L, 0L, 0L) AS slots",
        "int(sin(id) + id % 40 / 20 + 2 * sin(7 * id) > 1) AS label",
        f"array_remove(sequence(0, {n_folds - 1}), int(id % 23)) AS subsets",
    )
    problems = [Problem(fold, 1.0, 3.0) for fold in range(n_folds)]
    return checkpoint_to_shared_dir(df), PairedModels.untrained(
        Design(2, 41), [Scaler.neutral(2)] * n_folds, problems
    )


def test_fit_avoids_shuffles_and_writes_and_shares_passes_across_folds(spark):
    job_counts = []
    for df, models in (make_folds(spark, 1), make_folds(spark, 20)):
        with measured(spark) as metrics:
            models.fit(df, 1e-6)
        assert sum(metrics.rows_shuffled) == sum(metrics.rows_written) == 0
        job_counts.append(metrics.jobs)
    assert job_counts[1] <= job_counts[0] + 3 < 25


def test_warm_start_reduces_passes_and_grouping_preserves_coefficients(
    spark, monkeypatch, caplog
):
    caplog.set_level(logging.INFO, paired.__name__)
    df, models = make_folds(spark, 2)
    joint_fit = models.fit(df, 1e-7)
    warm_fit = replace(models, coefficients=joint_fit.coefficients.round(3)).fit(
        df, 1e-7
    )
    cold_passes, warm_passes = map(
        int, re.findall(r"2 models of 44 coefficients in (\d+) passes", caplog.text)
    )
    assert warm_passes < cold_passes
    np.testing.assert_allclose(warm_fit.coefficients, joint_fit.coefficients, atol=1e-6)

    with monkeypatch.context() as patch:
        patch.setattr(paired, "MAX_SHARED_COEFFICIENTS", 1)
        groups = list(models._groups())
    per_group_coefficients = np.hstack(
        [group.fit(df, 1e-7).coefficients for group in groups]
    )
    assert (
        len(groups) == 2
        and np.abs(per_group_coefficients - joint_fit.coefficients).max() < 1e-12
    )


@pytest.fixture(scope="module")
def wide_rows(spark, sample_dir):
    return written(features.pregame_rows(Feeds(spark, sample_dir), full=True))


def test_bundle_reads_are_snapshot_isolated_and_concurrent_writes_are_merged(
    spark, tmp_path
):
    bundle = Bundle(spark, str(tmp_path))
    reader = bundle.draft()
    with bundle.new_version() as draft:
        draft.save_temperature(2.0)
        bundle.save_blend(DEFAULT_BLEND)
        assert bundle.temperature() == 1 and draft.blend() is None
    assert (bundle.temperature(), bundle.blend()) == (2, DEFAULT_BLEND)
    assert (reader.temperature(), reader.blend()) == (1, None)
    bundle.save_temperature(2.0)
    assert bundle.versions() == [1, 2]
