import numpy as np
import pandas as pd
import pytest

from matchcast.models import sums
from matchcast.models.linear import LogisticProblem, fit_logistic, fit_ridge
from matchcast.models.scaling import Scaler, get_feature_groups, fit_scaler
from matchcast.models.selection import EarlyStopping
from matchcast.models.strengths import fit_strengths
from matchcast.operators.checks import DataCheckError
from matchcast.queries import models
from matchcast.runtime import checkpoint_to_shared_dir, create_small_df
from tests import brute_force
from tests.support import assert_same_rows, make_game, run_reference_sql, write_feeds


def test_sum_over_partitions_tree_aggregates_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 2)
    total = sums.sum_over_partitions(
        spark.range(0, 100, 1, 7),
        2,
        lambda batches: (np.array([len(b), b["id"].to_numpy().sum()]) for b in batches),
    )
    assert total.tolist() == [100, 4950]


def test_scaler_imputes_mean_and_uses_unit_scale_for_constant_features(spark):
    df = create_small_df(
        spark,
        [([value, 0.1, None],) for value in (1.0, 3.0, None)],
        "features array<double>",
    )
    assert fit_scaler(df, 3) == Scaler(
        pytest.approx([2, 0.1, 0]), pytest.approx([(2 / 3) ** 0.5, 1, 1]), [1, 0, 3]
    )


def test_feature_groups_exclude_outcomes_ids_and_betting_lines(spark):
    columns = "temp roof_dome margin y_home home_score home_qb_idx home_moneyline home_x away_x".split()
    df = spark.range(1).selectExpr(
        "'A' AS home_team", *(f"1D AS {name}" for name in columns)
    )
    assert get_feature_groups(df) == {
        "game": ["temp", "roof_dome"],
        "home": ["home_x"],
        "away": ["away_x"],
    }
    with pytest.raises(ValueError, match="away"):
        get_feature_groups(df.drop("away_x"))


def test_ridge_rejects_empty_or_non_finite_training_data(spark):
    df = create_small_df(
        spark, [([float("inf")], 1.0)], "features array<double>, y double"
    )
    with pytest.raises(DataCheckError, match="not finite"):
        fit_ridge(df, Scaler([0.0], [1.0], [0]), ["y"], 10.0)
    with pytest.raises(DataCheckError, match="no training row"):
        fit_ridge(df.where("y < 0"), Scaler([0.0], [1.0], [0]), ["y"], 10.0)


def test_joint_logistic_fit_matches_reference_on_each_subset(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3)) * [1, 10, 200]
    y = (rng.random(300) < brute_force.sigmoid(x[:, 0] + x[:, 1])).astype(int)
    rows = [(list(x[n]), int(y[n]), [0, 1] if n < 100 else [0]) for n in range(300)]
    df = create_small_df(
        spark, rows, "features array<double>, label int, subsets array<int>"
    )
    identity_scaler = Scaler([0.0] * 3, [1.0] * 3, [0] * 3)
    fitted_models = fit_logistic(
        df,
        [
            LogisticProblem(identity_scaler, 0.01),
            LogisticProblem(identity_scaler, 30.0, subset=1),
        ],
    )
    for model, (n, penalty) in zip(
        fitted_models, [(300, 0.01), (100, 30.0)], strict=True
    ):
        weights, intercept = brute_force.logistic(x[:n], y[:n], penalty)
        assert [*model.weights, model.intercept] == pytest.approx(
            [*weights, intercept], abs=1e-9
        )


def test_early_stopping_triggers_after_two_consecutive_steps_below_min_improvement():
    early_stopping = EarlyStopping()
    steps = [
        (early_stopping.is_new_best(loss), early_stopping.should_stop)
        for loss in (0.7, 0.8, 0.6, 0.59995, 0.61)
    ]
    assert steps == [
        (True, False),
        (False, False),
        (True, False),
        (False, False),
        (False, True),
    ]
    assert early_stopping.best == 2


def test_single_class_labels_yield_no_candidates_or_strengths(spark, tmp_path):
    home_wins = [
        make_game(f"g{season}", season=season, home_score=7.0, away_score=0.0)
        for season in (2021, 2022, 2023)
    ]
    data_dir = write_feeds(tmp_path, schedules=home_wins)
    assert models.select_by_validation(spark, data_dir).isEmpty()
    assert models.paired_strengths(spark, data_dir).isEmpty()


@pytest.mark.query("paired_strengths")
def test_strengths_match_a_dense_fit(result, league_dir):
    games = (
        run_reference_sql(league_dir, "modelled_games")
        .dropna(subset="y")
        .query("split == 'train'")
    )
    domains = ["team", "qb", "coach"]
    home, away = (
        pd.get_dummies(
            games[[f"{side}_team", f"{side}_qb_id", f"{side}_coach"]],
            domains,
            ":",
            dtype=float,
        )
        for side in ("home", "away")
    )
    design_matrix = home.sub(away, fill_value=0)
    weights, home_advantage = brute_force.logistic(
        design_matrix.to_numpy(), games.y, 1.0
    )
    counts = home.add(away, fill_value=0).sum().astype(int)
    rows = [
        (*name.split(":", 1), counts[name], np.exp(weight))
        for name, weight in zip(design_matrix, weights, strict=True)
    ]
    rows.append(("home", "home", len(games), np.exp(home_advantage)))
    expected = pd.DataFrame(rows, columns=["domain", "token", "n_games", "odds_factor"])
    assert_same_rows(result, expected, tolerance=1e-7)


def test_combined_strength_of_collinear_entities_matches_win_rate(spark):
    games = spark.range(20_000).selectExpr(
        "int(id % 5 < 2) AS y_home",
        *(f"'ours' AS home_{name}" for name in ("team", "qb_id", "coach")),
        *(f"string(NULL) AS away_{name}" for name in ("team", "qb_id", "coach")),
    )
    (strength,) = (
        fit_strengths(checkpoint_to_shared_dir(games), 100.0, 1e-3)
        .selectExpr("sum(weight)")
        .first()
    )
    assert brute_force.sigmoid(strength) == pytest.approx(0.4, abs=0.002)


def load_settled_forecasts(data_dir):
    return (
        run_reference_sql(data_dir, "forecast_games")
        .dropna(subset="y")
        .query("game_type == 'REG'")
    )


@pytest.mark.query("fit_temperature")
def test_season_temperatures_match_bisection(result, league_dir):
    rows = []
    for season, games in load_settled_forecasts(league_dir).groupby("season"):
        temperature = brute_force.temperature(games.z, games.y, 0.05, 20)
        rows.append(
            (
                season,
                len(games),
                temperature,
                *(
                    brute_force.mean_logit_loss(games.z / t, games.y)
                    for t in (1, temperature)
                ),
            )
        )
    assert_same_rows(result, pd.DataFrame(rows, columns=result.columns))


@pytest.mark.query("weekly_safe_temperature")
def test_weekly_temperatures_match_bisection(result, league_dir):
    games = load_settled_forecasts(league_dir)
    rows = []
    for season, week in set(zip(games.season, games.week, strict=True)):
        prior_games = games[(games.season == season) & (games.week < week)]
        temperature = (
            brute_force.temperature(prior_games.z, prior_games.y, 0.9, 2)
            if prior_games.y.nunique() == 2
            else 1.0
        )
        raw_loss, scaled_loss = (
            (
                brute_force.mean_log_loss(
                    brute_force.sigmoid(prior_games.z / t), prior_games.y
                )
                if len(prior_games)
                else np.nan
            )
            for t in (1, temperature)
        )
        rows.append(
            (
                season,
                week,
                len(prior_games),
                temperature if scaled_loss < raw_loss else 1.0,
                raw_loss,
                min(raw_loss, scaled_loss),
            )
        )
    assert_same_rows(result, pd.DataFrame(rows, columns=result.columns))
