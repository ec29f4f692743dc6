"""Check the end-to-end train-and-serve queries against each other and against reference implementations."""

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest

from matchcast.features.games import BETTING_LINE_COLUMNS
from matchcast.models.scores import PROJECTION_COLUMNS
from matchcast.plans.features import pregame_rows
from matchcast.plans.workflow import MANIFEST
from matchcast.sources.feeds import Feeds
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_feed,
    run_reference_sql,
    to_pandas,
    write_feeds,
)

pytestmark = pytest.mark.parametrize("league_dir", ["sample_dir"], indirect=True)


def write_feeds_with_overrides(league_dir, output_dir, **overrides):
    base_feeds = {
        name: read_feed(league_dir, name)
        for name in ("schedules", "injuries", "teams", "team_aliases")
    }
    return write_feeds(output_dir, **base_feeds | overrides)


@pytest.mark.query("predict_week_blended", "predict_week_pure", "train_score_models")
def test_blended_picks_apply_default_blend_and_guardrails(
    result, result_of, league_dir
):
    games = (
        result_of("predict_week_pure")
        .drop(columns=PROJECTION_COLUMNS)
        .merge(result_of("train_score_models"))
    )
    expected = brute_force.apply_default_blend(
        games.merge(run_reference_sql(league_dir, "attach_market_lines"))
    )
    assert 0 < expected.is_overlay.sum() < expected.edge.count() < len(expected)
    assert_same_rows(result, expected[result.columns], tolerance=1e-7)


def parse_odds_snapshots(responses):
    """Parse the events in valid API responses into snapshots, numbered from oldest to newest."""
    snapshots = []
    for response in sorted(
        responses,
        key=lambda response: (response["fetched_at"], response["response_id"]),
    ):
        try:
            events = (
                json.loads(response["body"] or "")
                if (response["http_status"] or 400) < 400
                else []
            )
        except json.JSONDecodeError:
            continue
        for event in events if isinstance(events, list) else []:
            snapshots.append(
                event
                | {
                    "event_id": event.get("id"),
                    "snapshot_id": len(snapshots),
                    **response,
                }
            )
    return [snapshot for snapshot in snapshots if snapshot["event_id"] is not None]


@pytest.mark.query("live_odds_pricing", "predict_week_pure")
def test_live_pricing_uses_odds_as_of_week_start(
    result, result_of, league_dir, tmp_path
):
    schedule = pd.DataFrame(read_feed(league_dir, "schedules")).query("season == 2025")
    game_dates = pd.to_datetime(
        schedule.gameday, format="%Y-%m-%d", errors="coerce", utc=True
    )
    week_starts = (
        game_dates.groupby(schedule.week)
        .min()
        .fillna(pd.Timestamp("2025-11-05", tz="UTC"))
    )
    snapshots = parse_odds_snapshots(read_feed(league_dir, "odds_responses"))
    weekly_results = []
    for week, picks in result_of("predict_week_pure").groupby("week"):
        as_of_snapshots = [
            snapshot
            for snapshot in snapshots
            if snapshot["fetched_at"].replace(tzinfo=dt.timezone.utc)
            <= week_starts[week]
        ]
        lines = run_reference_sql(
            write_feeds_with_overrides(
                league_dir, tmp_path / str(week), odds_events=as_of_snapshots
            ),
            "attach_market_lines",
        )
        fetched_at_by_event = {
            snapshot["event_id"]: snapshot["fetched_at"] for snapshot in as_of_snapshots
        }
        lines["quoted_at"] = pd.to_datetime(
            lines.event_id.map(fetched_at_by_event), utc=True
        )
        weekly_results.append(
            brute_force.apply_default_blend(picks.merge(lines)).assign(
                priced_at=week_starts[week]
            )
        )
    expected = pd.concat(weekly_results)
    assert expected.n_filled.sum() > 0
    assert_same_rows(result, expected[result.columns], tolerance=1e-7)


@pytest.mark.query(
    "season_review", "train_win_classifier", "train_score_models", "win_model_overlays"
)
def test_season_review_joins_calibration_bins_score_projections_and_ranked_edges(
    result, result_of, league_dir
):
    test_predictions = (
        result_of("train_win_classifier")
        .query("split == 'test'")
        .rename(columns={"p_home": "p_model"})
    )
    market = result_of("win_model_overlays")[
        ["game_id", "p_market_cal", "p_meta", "edge"]
    ]
    matchups = run_reference_sql(league_dir, "modelled_games")[
        ["game_id", "week", "home_team", "away_team"]
    ]
    games = (
        test_predictions.merge(result_of("train_score_models"))
        .merge(matchups)
        .merge(market, how="left")
    )
    games = games.sort_values("game_id")
    games["p_raw"] = brute_force.sigmoid(games.logit)
    games["bin"] = (10 * games.p_raw).astype(int)
    bins = games.groupby("bin").agg(
        n_games=("p_raw", "size"), avg_p=("p_raw", "mean"), frac_pos=("y_home", "mean")
    )
    eligible_games = games.query(
        "0.1 <= p_market_cal <= 0.9 and 0.1 <= p_meta <= 0.9 and 0.05 <= abs(edge) <= 0.3"
    )
    games["preview_rank"] = eligible_games.edge.abs().rank(
        method="first", ascending=False
    )
    assert 0 < len(eligible_games) < len(market) <= len(games)
    assert_same_rows(result, games.join(bins, on="bin")[result.columns], tolerance=1e-7)


def upsert_rows(rows, updates, key_fn):
    latest_by_key = {key_fn(row): row for row in rows}
    for update in sorted(
        updates, key=lambda update: (update["pulled_at"], update["update_id"])
    ):
        latest_by_key[key_fn(update)] = update
    original_lines = {
        key_fn(row): {
            line: row[line]
            for line in BETTING_LINE_COLUMNS
            if row.get(line) is not None
        }
        for row in rows
    }
    return [row | original_lines.get(key, {}) for key, row in latest_by_key.items()]


@pytest.mark.query(
    "feeds_to_picks",
    "predict_week_pure",
    "season_backtest",
    "weekly_backtest",
    "train_win_classifier",
)
def test_manifest_and_backtest_row_counts_reconcile_with_other_queries(
    result, result_of, league_dir
):
    row_counts = result.sort_values("stage_no").set_index("stage").n_rows
    assert tuple(row_counts.index) == MANIFEST
    assert all(
        row_counts[name] == len(result_of(name))
        for name in ("predict_week_pure", "train_win_classifier")
    )
    n_test = (result_of("train_win_classifier").split == "test").sum()
    assert result_of("season_backtest").set_index("fold").n_eval["2024"] == n_test
    assert 0 < result_of("weekly_backtest").set_index("fold").n_eval["mean"] < n_test
