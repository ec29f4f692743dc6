"""Check approximate aggregations and random sampling against exact results."""

import math

import numpy as np
import pytest

from matchcast.evaluation.audits import PERCENTILES
from matchcast.queries.sql import build_equivalent_sql
from tests.support import run_sql


@pytest.mark.query("approx_play_quantiles")
def test_approx_percentiles_are_within_rank_error_bound(result, league_dir):
    plays = run_sql(league_dir, "FROM plays")
    assert len(result) == 4 * plays.season.nunique()
    for _, row in result.iterrows():
        values = plays.loc[plays.season == row.season, row.measure].dropna().to_numpy()
        assert row.n_values == len(values)
        for name, fraction in PERCENTILES.items():
            assert np.sum(values < row[name]) <= (fraction + 0.001) * len(values) + 1
            assert np.sum(values <= row[name]) >= (fraction - 0.001) * len(values) - 1


@pytest.mark.query("approx_feed_cardinality")
def test_approx_distinct_counts_are_within_five_percent(result, league_dir):
    exact = run_sql(
        league_dir,
        f"""SELECT coalesce(season::TEXT, 'all') AS scope, count(*) AS n_rows, count(DISTINCT game_id) AS n_games,
                   count(DISTINCT canonical) AS n_teams, count(DISTINCT passer_player_id) AS n_passers,
                   count(DISTINCT game_id || '/' || drive) AS n_drives
            FROM plays LEFT JOIN ({build_equivalent_sql("canonical_teams")}) ON raw = posteam GROUP BY ROLLUP (season)""",
    ).set_index("scope")
    approx = result.set_index("scope").loc[exact.index]
    assert approx.n_rows.equals(exact.n_rows)
    assert ((approx - exact).abs() <= 0.05 * exact).all(axis=None)


@pytest.mark.query("stratified_holdout")
def test_stratified_holdout_samples_twenty_percent_of_each_label(result, league_dir):
    decided_games = run_sql(
        league_dir,
        "FROM schedules WHERE game_type = 'REG' AND home_score <> away_score",
    )
    assert sorted(result.game_id) == sorted(decided_games.game_id)
    for _, stratum in result.groupby("y_home"):
        assert stratum.in_holdout.sum() == math.ceil(len(stratum) / 5)
    for _, season in result.groupby("season"):
        assert season.in_holdout.mean() == pytest.approx(
            0.2, abs=2 / math.sqrt(len(season))
        )
