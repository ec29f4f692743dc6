"""Tests for the pre-game features and the models and backtests trained on them."""

import datetime as dt
import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from matchcast.config import TEAM_WEEK_KEY, WEEK_KEY
from matchcast.evaluation import backtest
from matchcast.evaluation.metrics import METRICS
from matchcast.features import pregame
from matchcast.models import win
from matchcast.models.roster import Roster
from matchcast.models.win import build_model_inputs
from matchcast.operators.packing import unpack_columns
from matchcast.plans import features
from matchcast.runtime import checkpoint_to_shared_dir, run_concurrently
from matchcast.sources.feeds import Feeds
from tests import brute_force
from tests.support import (
    assert_same_rows,
    feed,
    make_game,
    run_reference_sql,
    to_pandas,
    write_feeds,
)


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return checkpoint_to_shared_dir(features.pregame_rows(Feeds(spark, sample_dir)))


@pytest.fixture(scope="module")
def full_rows(spark, sample_dir):
    return checkpoint_to_shared_dir(
        features.pregame_rows(Feeds(spark, sample_dir), full=True)
    )


@pytest.fixture(scope="module")
def baseline(sample_dir):
    """Return labelled games with a baseline predictor: home minus away win rate over the last eight games."""
    games = run_reference_sql(sample_dir, "modelled_games").dropna(subset="y")
    win_rate = (
        run_reference_sql(sample_dir, "win_rates")
        .set_index(TEAM_WEEK_KEY)
        .win_pct_l8.fillna(0.5)
    )
    home, away = (
        win_rate.loc[pd.MultiIndex.from_frame(games[[*WEEK_KEY, side]])]
        for side in ("home_team", "away_team")
    )
    return games.assign(gap=home.to_numpy() - away.to_numpy())


def mean_auc(games, group_by):
    return np.mean(
        [
            brute_force.auc(fold.gap, fold.y)
            for _, fold in games.groupby(group_by)
            if fold.y.nunique() == 2
        ]
    )


def test_features_have_no_leakage_from_current_or_future_weeks(
    spark, awkward, awkward_dir, tmp_path
):
    def is_before_cutoff(row):
        return (row["season"], row["week"]) < (2023, 2)

    def perturb_game(row):
        swapped_scores = (
            {}
            if is_before_cutoff(row)
            else {"home_score": row["away_score"], "away_score": row["home_score"]}
        )
        return row | swapped_scores | {"home_moneyline": 900.0, "spread_line": 20.0}

    overrides = {
        "plays": filter(is_before_cutoff, awkward["plays"]),
        "schedules": map(perturb_game, awkward["schedules"]),
    }

    def build_features(feeds_dir):
        features_df = unpack_columns(
            features.pregame_rows(Feeds(spark, feeds_dir), full=True)
        ).where("season * 100 + week <= 202302")
        return to_pandas(features_df).drop(
            columns=["y_home", "margin", "home_score", "away_score"]
        )

    perturbed_dir = write_feeds(tmp_path, **awkward | overrides)
    assert_same_rows(
        *run_concurrently(
            spark,
            lambda: build_features(awkward_dir),
            lambda: build_features(perturbed_dir),
        )
    )


def test_counts_only_injury_reports_before_game_day(spark):
    games = [
        make_game("a", gameday="2020-09-13"),
        make_game("b", home="C", gameday="TBD"),
        make_game("c", week=2, gameday=None),
    ]
    days_and_hours = (12, 23), (13, 0), (13, 23), (14, 0)
    timestamps = [
        None,
        *(
            dt.datetime(2020, 9, *day_hour, tzinfo=dt.timezone.utc)
            for day_hour in days_and_hours
        ),
    ]
    reports = [
        {
            "season": 2020,
            "week": week,
            "team": team,
            "position": "QB",
            "status": "Out",
            "date_modified": timestamp,
        }
        for week, team in ((1, "A"), (1, "C"), (2, "A"))
        for timestamp in timestamps
    ]
    absences_df = pregame.count_pregame_absences(
        feed(spark, "injuries", reports), feed(spark, "schedules", games)
    )
    counts = absences_df.select(
        "week", "team", "out_doubtful_total", "qb_out_count"
    ).collect()
    assert sorted(counts) == [(1, "A", 2, 2), (1, "C", 2, 2), (2, "A", 1, 1)]


def assert_calibrated_and_useful(predictions, baseline):
    held_out = baseline[baseline.split.isin(["valid", "test"])]
    assert dict(zip(predictions.game_id, predictions.y_home, strict=True)) == dict(
        zip(held_out.game_id, held_out.y, strict=True)
    )
    valid = predictions[predictions.split == "valid"]
    test = predictions[predictions.split == "test"]
    assert predictions.temperature.unique() == pytest.approx(
        [brute_force.temperature(valid.logit, valid.y_home, 0.05, 20)]
    )
    np.testing.assert_allclose(
        predictions.p_home,
        brute_force.sigmoid(predictions.logit / predictions.temperature),
    )
    baseline_auc = mean_auc(held_out[held_out.split == "test"], "season")
    assert brute_force.auc(test.logit, test.y_home) >= baseline_auc - 1 / math.sqrt(
        len(test)
    )


def split_report(report):
    folds, (mean,) = report[report.fold != "mean"], report[
        report.fold == "mean"
    ].to_dict("records")
    assert {name: mean[name] for name in METRICS} == pytest.approx(
        folds[METRICS].mean().to_dict()
    )
    assert (
        mean["n_eval"] == folds.n_eval.sum()
        and np.isnan([mean["n_train"], mean["temperature"]]).all()
    )
    return folds, mean


@pytest.fixture(scope="module")
def weekly_report(rows):
    return to_pandas(backtest.weekly_backtest(rows, 2024))


def brute_force_logits(train, games, penalties):
    """Fit a single-machine reference win model on ``train`` and return its logits for ``games``."""
    raw_train, raw_eval = (
        pd.DataFrame(np.stack(split.features)) for split in (train, games)
    )
    identity_cols = (
        brute_force.signed_identities(train).columns if penalties.identity else []
    )
    x_train, x_eval = (
        np.hstack(
            [
                brute_force.standardise(values, raw_train),
                identities.reindex(columns=identity_cols),
            ]
        )
        for values, identities in zip(
            (raw_train, raw_eval),
            map(brute_force.signed_identities, (train, games)),
            strict=True,
        )
    )
    column_penalties = [penalties.form] * raw_eval.shape[1] + [
        penalties.identity
    ] * len(identity_cols)
    weights, intercept = brute_force.logistic(
        x_train, train.label, column_penalties, win.INTERCEPT_PENALTY
    )
    return np.nan_to_num(x_eval) @ weights + intercept


def brute_force_penalties(train, valid):
    def validation_loss(penalties):
        return brute_force.mean_logit_loss(
            brute_force_logits(train, valid, penalties), valid.label
        )

    return min(win.PENALTY_CANDIDATES, key=validation_loss)


def test_models_with_and_without_identities_match_brute_force(rows, monkeypatch):
    monkeypatch.setattr(win, "TOLERANCE", 1e-8)
    inputs = build_model_inputs(rows).where(win.IS_TRAINABLE)
    games = to_pandas(inputs)
    penalty_grid = [win.Penalties(300.0, None), win.Penalties(30.0, 100.0)]
    indexed = win.IndexedGames.of(inputs, Roster.of(inputs))
    actual = indexed.score(
        indexed.fit(["season < 2022"] * 2, penalty_grid), ["season = 2022"] * 2
    )
    for model_index, penalties in enumerate(penalty_grid):
        eval_games = games.query("season == 2022")
        expected = eval_games[["game_id"]].assign(
            logit=brute_force_logits(
                games.query("season < 2022"), eval_games, penalties
            )
        )
        assert_same_rows(
            actual.selectExpr("game_id", f"logits[{model_index}] AS logit"),
            expected,
            tolerance=1e-6,
        )


@pytest.mark.query("win_model_skill")
def test_tuned_and_calibrated_model_metrics_match_brute_force(
    spark, result, league_dir
):
    games = to_pandas(
        build_model_inputs(features.pregame_rows(Feeds(spark, league_dir)))
    ).dropna(subset="label")
    train, valid, test = map(
        games.query, ("2018 <= season <= 2022", "season == 2023", "season == 2024")
    )
    penalties = brute_force_penalties(train, valid)
    temperature = brute_force.temperature(
        brute_force_logits(train, valid, penalties), valid.label, 0.05, 20
    )
    games_with_odds = test[
        test.game_id.isin(
            run_reference_sql(league_dir, "modelled_games")
            .dropna(subset="p_market")
            .game_id
        )
    ]
    p = brute_force.sigmoid(
        brute_force_logits(train, games_with_odds, penalties) / temperature
    )
    expected = ((p - games_with_odds.label) ** 2).mean(), brute_force.mean_log_loss(
        p, games_with_odds.label, 1e-6
    )
    actual = result.set_index("split").loc["test", ["brier_model", "logloss_model"]]
    assert tuple(actual) == pytest.approx(expected, abs=1e-3)


def test_weekly_fold_matches_brute_force(rows, weekly_report):
    games = to_pandas(build_model_inputs(rows)).dropna(subset="label")
    games["draw"] = games.game_id.map(
        lambda game_id: hashlib.md5(f"42:{game_id}".encode()).hexdigest()
    )
    history = games.query("season * 100 + week < 202409")
    eval_games = games.query("season == 2024 and week == 9")
    n_calib = math.ceil(len(history) / 5)
    n_wins = round(n_calib * history.label.mean())
    is_calibration = history.groupby("label").draw.rank() <= np.where(
        history.label == 1, n_wins, n_calib - n_wins
    )
    train = history[~is_calibration]
    calibration = history[is_calibration]
    penalties = brute_force_penalties(
        games.query("season < 2023"), games.query("season == 2023")
    )
    temperature = brute_force.temperature(
        brute_force_logits(train, calibration, penalties), calibration.label, 0.9, 2
    )
    loss = brute_force.mean_logit_loss(
        brute_force_logits(train, eval_games, penalties) / temperature, eval_games.label
    )
    actual = weekly_report.set_index("fold").loc["9"]
    assert (actual.temperature, actual.logloss) == pytest.approx(
        (temperature, loss), abs=1e-5
    )


def test_backtests_with_little_or_no_history(rows):
    folds, _ = split_report(
        to_pandas(backtest.weekly_backtest(rows.where("week <= 6"), 2018))
    )
    assert (
        list(folds.fold) == list("23456")
        and set(folds.n_calib) == {0}
        and set(folds.temperature) == {1.55}
    )
    assert backtest.season_backtest(rows.where("season = 2018")).isEmpty()
    assert backtest.run_score_backtest(
        rows.where("season = 2018"), ["rest_diff"]
    ).isEmpty()
