import hashlib
import math
from dataclasses import asdict

import numpy as np
import pytest

from matchcast.market.blend import DEFAULT_BLEND, Blend, with_stacked_probability
from matchcast.models.bundle import Bundle
from matchcast.plans import serving
from matchcast.queries import common, market
from matchcast.sources.feeds import Feeds
from tests import brute_force
from tests.brute_force import logit, sigmoid
from tests.support import (
    assert_same_rows,
    make_game,
    read_sheets,
    run_reference_sql,
    to_pandas,
    write_feeds,
)


def load_games_with_odds(folder):
    games = run_reference_sql(folder, "modelled_games").dropna(subset=["y", "p_fair"])
    return games[games.season.isin([2023, 2024])].copy()


def calibrate(games):
    """Add Platt scaling columns, fitted on all validation-season games that have odds."""
    is_validation = games.season == 2023
    games["flipped"] = (
        brute_force.auc(games.p_fair[is_validation], games.y[is_validation]) < 0.5
    )
    games["p_market"] = np.where(games.flipped, 1 - games.p_fair, games.p_fair)
    (games["platt_a"],), games["platt_b"] = brute_force.logistic(
        logit(games.p_market[is_validation]), games.y[is_validation], 1.0
    )
    games["p_market_cal"] = sigmoid(
        games.platt_a * logit(games.p_market) + games.platt_b
    )
    return games


def fit_blend(folder):
    """Fit a reference blend and return it along with the games that have forecasts, with ``p_meta`` added."""
    games = calibrate(load_games_with_odds(folder)).merge(
        run_reference_sql(folder, "forecast_games")[["game_id", "z", "p_model"]]
    )
    is_validation = games.season == 2023
    features = np.column_stack([games.z / 1.8841, logit(games.p_market_cal)])
    caps = np.quantile(np.abs(features[is_validation]), 0.99, axis=0).clip(2.5, 8)
    features = features.clip(-caps, caps)

    hashes = games.game_id.map(
        lambda game_id: hashlib.md5(f"42:{game_id}".encode()).hexdigest()
    )
    holdout_indices = [
        stratum.sort_values().index[: math.ceil(3 * len(stratum) / 10)]
        for _, stratum in hashes[is_validation].groupby(games.y)
    ]
    is_holdout = games.index.isin(np.concatenate(holdout_indices))
    is_train = is_validation & ~is_holdout
    means = features[is_train].mean(axis=0)
    scales = features[is_train].std(axis=0)
    weights, intercept = brute_force.logistic(
        (features[is_train] - means) / scales, games.y[is_train], 1.0
    )
    games["p_meta"] = sigmoid((features - means) / scales @ weights + intercept)

    holdout = games[is_holdout]
    candidate_probs = [
        step / 200 * holdout.p_meta + (1 - step / 200) * holdout.p_market_cal
        for step in range(201)
    ]
    best_weight = (
        np.argmin(
            [
                brute_force.mean_log_loss(probs, holdout.y, 1e-6)
                for probs in candidate_probs
            ]
        )
        / 200
    )
    calibration = games.iloc[0][["flipped", "platt_a", "platt_b"]]
    return (
        Blend(
            is_train.sum(),
            is_holdout.sum(),
            *calibration,
            *caps,
            *means,
            *scales,
            *weights,
            intercept,
            best_weight,
        ),
        games,
    )


@pytest.mark.query("calibrate_market")
def test_market_calibration_matches_brute_force(result, league_dir):
    assert_same_rows(
        result, calibrate(load_games_with_odds(league_dir))[result.columns]
    )


def test_calibration_flips_inverted_market_probabilities(spark, tmp_path):
    upsets = [
        make_game(
            f"g{line}",
            season=2023,
            home_score=points,
            away_score=10.0,
            home_moneyline=line,
            away_moneyline=-line,
        )
        for line, points in [(-300.0, 7.0), (-150.0, 3.0), (120.0, 14.0), (250.0, 17.0)]
    ]
    folder = write_feeds(tmp_path, schedules=upsets)
    actual_df = market.calibrate_market(spark, folder)
    assert actual_df.first().flipped
    assert_same_rows(
        actual_df, calibrate(load_games_with_odds(folder))[actual_df.columns]
    )


@pytest.mark.query("fit_market_blend")
def test_fitted_blend_matches_brute_force(result, league_dir):
    expected, _ = fit_blend(league_dir)
    assert result.to_dict("records") == [pytest.approx(asdict(expected), abs=1e-9)]


@pytest.mark.query("season_overlays")
def test_season_overlays_match_brute_force(result, league_dir):
    games = (
        fit_blend(league_dir)[1]
        .query("season == 2024")
        .eval("edge = p_meta - p_market_cal")
    )
    in_range = games.p_market_cal.between(0.1, 0.9) & games.p_meta.between(0.1, 0.9)
    is_overlay = in_range & games.edge.abs().between(0.05, 0.2)
    assert_same_rows(
        result, games.assign(is_overlay=is_overlay.astype(int))[result.columns]
    )


@pytest.mark.query("win_model_overlays")
def test_win_model_is_blended_with_same_calibrated_market(result, league_dir):
    expected = calibrate(load_games_with_odds(league_dir)).query("season == 2024")
    assert_same_rows(
        result[["game_id", "p_market_cal"]], expected[["game_id", "p_market_cal"]]
    )
    uncapped = result[
        (logit(result[["p_model", "p_market_cal"]]).abs() < 2.5).all(axis=1)
    ]
    features = np.column_stack(
        [logit(uncapped.p_model), logit(uncapped.p_market_cal), np.ones(len(uncapped))]
    )
    coefficients = np.linalg.lstsq(features, logit(uncapped.p_meta))[0]
    np.testing.assert_allclose(
        sigmoid(features @ coefficients) - uncapped.p_market_cal,
        uncapped.edge,
        atol=1e-9,
    )


@pytest.mark.query("win_model_skill")
def test_win_model_skill_covers_all_games_with_market_probability(result, league_dir):
    games = run_reference_sql(league_dir, "modelled_games").dropna(
        subset=["y", "p_market"]
    )
    assert set(result.split) == {"valid", "test"}
    for row in result.itertuples():
        split = games[games.split == row.split]
        assert (row.n_games, row.brier_market) == (
            len(split),
            pytest.approx(((split.p_market - split.y) ** 2).mean()),
        )


def test_blend_falls_back_to_model_probability_without_validation_games(
    spark, tmp_path
):
    test_split_game = make_game(
        "g",
        season=2024,
        home_score=3.0,
        away_score=0.0,
        home_moneyline=-110.0,
        away_moneyline=-110.0,
    )
    folder = write_feeds(
        tmp_path,
        schedules=[test_split_game],
        outside_forecasts=[{"game_id": "g", "home_logit": 0.9}],
    )
    assert market.fit_market_blend(spark, folder).first().asDict() == asdict(Blend())
    overlay = market.season_overlays(spark, folder).first()
    assert (overlay.p_meta, overlay.p_market_cal, overlay.is_overlay) == (
        overlay.p_model,
        0.5,
        1,
    )


def test_shrunk_overlays_are_exported_for_every_week(spark, awkward_dir, tmp_path):
    games_df = common.forecast_games(Feeds(spark, awkward_dir))
    actual = to_pandas(
        serving.export_season_overlays(
            games_df, DEFAULT_BLEND, str(tmp_path), shrunk=True
        )
    )
    unshrunk_df = with_stacked_probability(games_df, DEFAULT_BLEND)
    assert_same_rows(
        actual[["game_id", "edge"]],
        unshrunk_df.selectExpr("game_id", "0.96D * edge AS edge"),
    )
    sheets = read_sheets(tmp_path)
    assert len(sheets) == actual.groupby(["season", "week"]).ngroups and any(
        sheet.empty for sheet in sheets.values()
    )
    assert sum(map(len, sheets.values())) == actual.is_overlay.sum() > 0
    assert all(sheet.edge.abs().is_monotonic_decreasing for sheet in sheets.values())


def test_bundle_uses_defaults_for_missing_values(spark, tmp_path):
    bundle = Bundle(spark, str(tmp_path))
    assert bundle.temperature() == 1 and bundle.blend() is None
    bundle.publish({"blend": asdict(DEFAULT_BLEND) | {"shrink_lambda": None}})
    assert bundle.blend().shrink_lambda == 0.9
