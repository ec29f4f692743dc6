"""Tests that high-cardinality fits produce the same models when their weights are sharded across executors."""

from contextlib import ExitStack
from dataclasses import replace

import numpy as np
import pytest

from matchcast.models import sharded
from matchcast.models.paired import Design, InteractionGate, PairedModels, Problem
from matchcast.models.roster import Roster
from matchcast.models.scaling import Scaler
from matchcast.models.sums import sum_over_partitions
from matchcast.models.win import PENALTY_CANDIDATES, IndexedGames, Penalties
from matchcast.runtime import checkpoint_to_shared_dir
from tests.support import feed, make_game
from tests.work import measured

N_SLOTS = 100_000


def make_games_df(spark, slot_stride=1):
    return spark.range(0, 600, 1, 4).selectExpr(
        "id",
        "array(sin(id), IF(id % 9 = 0, NULL, cos(3 * id))) AS features",
        f"array(1 + id % 40 * {slot_stride}, 1 + id % 37 * {slot_stride}, id % 3 * 21, 0L, 0L, 0L) AS slots",
        "int(sin(id) + id % 40 / 20 + 2 * sin(7 * id) > 1) AS label",
    )


def test_sharded_fit_matches_unsharded_coefficients_and_losses(spark, monkeypatch):
    df = checkpoint_to_shared_dir(
        make_games_df(spark).selectExpr(
            "*", "array_remove(array(0, 1), int(id % 5)) AS subsets"
        )
    )
    train_df = df.filter("id < 500")
    validation_df = df.filter("id >= 500")
    design = Design(
        2, 45, [InteractionGate(0, 0.5, 1.0)], [(0, 1)], [InteractionGate(1, 0.0, 1.0)]
    )
    problems = [
        Problem(0, 50.0, 30.0),
        Problem(1, 20.0, None),
        Problem(2, 1.0, 1.0, 0.25),
        Problem(1, 900.0, 900.0),
    ]
    initial_coefficients = np.random.default_rng(1).normal(
        0, 0.05, (design.size, len(problems))
    )
    models = replace(
        PairedModels.untrained(design, [Scaler.neutral(2)] * 3, problems),
        coefficients=initial_coefficients,
    )
    expected = models.fit(train_df, 1e-4)

    with ExitStack() as cache_stack:
        actual = sharded.ShardedModels(models, train_df, cache_stack)
        monkeypatch.setattr(actual, "_groups", lambda: [[0, 1, 2], [3]])
        actual.minimise(1e-4)
        model_indices = [3, 0, 1, 2, 0]
        np.testing.assert_allclose(
            actual.take(model_indices).coefficients,
            expected.take(model_indices).coefficients,
            atol=1e-10,
        )
        assert actual.mean_losses(validation_df) == pytest.approx(
            expected.mean_losses(validation_df), abs=1e-10
        )


def test_model_selection_does_not_collect_all_candidate_coefficients(spark):
    games = IndexedGames(
        checkpoint_to_shared_dir(make_games_df(spark, 2_001)), Design(2, N_SLOTS)
    )
    with measured(spark) as metrics:
        selection = games.select(["id < 500"], ["id >= 500"])
    assert len(selection.losses[0]) == len(
        PENALTY_CANDIDATES
    ) and selection.models.coefficients.shape == (N_SLOTS + 3, 1)
    assert sum(metrics.bytes_returned) < 8 * N_SLOTS * len(PENALTY_CANDIDATES)


def test_large_vector_sum_is_collected_once_regardless_of_partition_count(spark):
    with measured(spark) as metrics:
        total = sum_over_partitions(
            spark.range(0, 60, 1, 6),
            100_000,
            lambda batches: [np.ones(100_000) for _ in batches],
        )
    assert set(total) == {6} and sum(metrics.bytes_returned) < 2 * total.nbytes


def test_multi_fold_fit_collects_coefficients_once(spark):
    games = IndexedGames(
        checkpoint_to_shared_dir(make_games_df(spark, 2_001)), Design(2, N_SLOTS)
    )
    fold_ends = range(500, 600, 10)
    with measured(spark) as metrics:
        models = games.fit(
            [f"id < {end}" for end in fold_ends], [Penalties()] * len(fold_ends)
        )
    assert models.coefficients[games.design.identities].any(axis=0).all()
    assert sum(metrics.bytes_returned) < 2 * models.coefficients.nbytes


def test_slot_lookup_does_not_shuffle_games(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    games = feed(
        session, "schedules", [make_game(str(n), home=f"T{n}") for n in range(30)]
    )
    roster = Roster.of(games)
    with measured(spark) as metrics:
        rows = roster.with_slots(games).collect()
    assert len({row.slots[0] for row in rows}) == 30 and sum(metrics.rows_shuffled) == 0
