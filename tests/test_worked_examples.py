"""Tests on small synthetic leagues with hand-computed results, to catch bugs shared with the reference SQL."""

import datetime as dt
import math

import pytest

from matchcast.market.lines import (
    SpreadSignConventions,
    fill_missing_lines,
    with_event_as_of,
)
from matchcast.market.overlays import with_preview_rank
from matchcast.queries import feeds, games, market, plays
from matchcast.runtime import create_small_df
from tests.support import (
    collect_column,
    feed,
    make_game,
    make_play,
    to_pandas,
    write_feeds,
)


def at(day, hour=0):
    return dt.datetime(2020, 9, day, hour, tzinfo=dt.timezone.utc)


def make_odds_snapshot(
    snapshot_id,
    event_id,
    fetched_at,
    commence_time="2020-09-13T17:00:00Z",
    home=None,
    away=None,
    spread=None,
):
    markets = [
        {
            "key": "h2h",
            "outcomes": [{"name": "A", "price": home}, {"name": "B", "price": away}],
        },
        {"key": "spreads", "outcomes": [{"name": "A", "point": spread}]},
    ]
    event_fields = {
        "event_id": event_id,
        "home_team": "A",
        "away_team": "B",
        "bookmakers": [{"key": "book", "markets": markets}],
    }
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": fetched_at,
        "commence_time": commence_time,
        **event_fields,
    }


def test_rest_and_travel(spark, tmp_path):
    schedule = [
        make_game("a", 1, gameday="2020-09-13"),
        make_game("b", 2, "B", "A", gameday="2020-09-17"),
        make_game("c", 4, gameday="2020-09-30"),
    ]
    feeds_dir = write_feeds(
        tmp_path, schedules=schedule, teams=[{"team_abbr": "A", "tz_offset": -3}]
    )
    feature_cols = (
        "rest_days",
        "short_week",
        "bye_prev",
        "tz_travel",
        "east_travel",
        "west_travel",
        "is_road",
    )
    rows = (
        games.rest_travel(spark, feeds_dir)
        .orderBy("team", "week")
        .select(*feature_cols)
        .collect()
    )
    assert rows[:3] == [
        (None, 0, 0, 0, 0, 0, 0),
        (4, 1, 0, 3, 1, 0, 1),
        (13, 0, 1, 0, 0, 0, 0),
    ]
    assert rows[3] == (None, 0, 0, -3, 0, 1, 1)


def test_win_rates_count_ties_as_non_wins_and_skip_unplayed_games(spark, tmp_path):
    home_scores = [7.0, 3.0, None, 7.0, 0.0, 7.0]
    schedule = [
        make_game(f"g{week}", week, home_score=score, away_score=3.0)
        for week, score in enumerate(home_scores, start=1)
    ]
    actual = (
        games.win_rates(spark, write_feeds(tmp_path, schedules=schedule))
        .where("team = 'A'")
        .orderBy("week")
    )
    to_date, last_4, last_8 = zip(
        *actual.select("win_pct_to_date", "win_pct_l4", "win_pct_l8").collect(),
        strict=True,
    )
    assert to_date == (None, 1, 1 / 2, 1 / 2, 2 / 3, 2 / 4)
    assert (last_4, last_8) == (
        (None, None, 1 / 2, 1 / 2, 2 / 3, 1 / 3),
        (None, None, None, None, 2 / 3, 2 / 4),
    )


def test_rates_shrink_towards_unweighted_season_mean(spark, tmp_path):
    rows = [
        make_play(1, interception=1),
        make_play(2, fumble=1, fumble_lost=1),
        *(make_play(n, posteam="B") for n in range(3, 11)),
    ]
    actual = (
        plays.shrunk_rates(spark, write_feeds(tmp_path, plays=rows * 2))
        .where("team = 'A'")
        .first()
    )
    assert (actual.intr, actual.fum_luck, actual.sr_3d_pass_shr) == (0.25, 0.25, None)
    assert (actual.int_rate_shr, actual.fum_rate_shr) == pytest.approx(
        ((1 + 75) / 302, (1 + 50) / 202)
    )


def test_odds_window_is_inclusive_and_counts_latest_snapshots(spark, tmp_path):
    start_times = {
        "first": "11T00:00:00",
        "last": "16T00:00:00",
        "early": "10T23:59:59",
        "late": "16T00:00:01",
    }
    events = [
        make_odds_snapshot(n, event_id, at(2), f"2020-09-{start}Z")
        for n, (event_id, start) in enumerate(start_times.items())
    ]
    schedule = [
        make_game("a", gameday="2020-09-13"),
        make_game("b", gameday="2020-09-14"),
        make_game("c", 2, gameday="TBD"),
    ]
    feeds_dir = write_feeds(
        tmp_path,
        schedules=schedule,
        odds_events=[*events, make_odds_snapshot(9, "late", at(1))],
    )
    dated, undated = (
        to_pandas(market.slate_odds_window(spark, feeds_dir))
        .sort_values("week")
        .itertuples()
    )
    assert (dated.window_start, dated.window_end, dated.n_games, dated.n_events) == (
        at(11),
        at(16),
        2,
        2,
    )
    assert (
        f"{undated.window_start:%F} {undated.window_end:%F} {undated.n_events}"
        == "2025-10-26 2025-11-25 0"
    )


def test_bookmaker_baseline_uses_last_complete_quote_before_kickoff(spark, tmp_path):
    quotes = [
        make_odds_snapshot(1, "e", at(11), home=100.0, away=100.0),
        make_odds_snapshot(2, "e", at(12), home=-300.0, away=100.0),
        make_odds_snapshot(3, "e", at(13), home=-900.0),
        make_odds_snapshot(4, "e", at(13, 17), home=-900.0, away=900.0),
    ]
    home_win = make_game("a", gameday="2020-09-13", home_score=7.0, away_score=3.0)
    feeds_dir = write_feeds(tmp_path, schedules=[home_win], odds_events=quotes * 2)
    (actual,) = market.bookmaker_baseline(spark, feeds_dir).collect()
    assert actual[1:] == pytest.approx((1, -math.log(0.6), 0.16, 0.25))


def test_overlays_are_settled_on_picked_side(spark, tmp_path):
    # Against even odds, these logits give edges of about 0.14, 0.14, -0.08 and 0.02.
    cases = {
        "won": (1.0, 7.0),
        "open": (1.0, None),
        "lost": (-0.9, 7.0),
        "no edge": (0.0, 7.0),
    }
    common_fields = {
        "home_moneyline": -110.0,
        "away_moneyline": -110.0,
        "away_score": 3.0,
    }
    feeds_dir = write_feeds(
        tmp_path,
        schedules=[
            make_game(game_id, home_score=score, **common_fields)
            for game_id, (_, score) in cases.items()
        ],
        outside_forecasts=[
            {"game_id": game_id, "home_logit": logit}
            for game_id, (logit, _) in cases.items()
        ],
    )
    assert market.overlay_results(spark, feeds_dir).first()[:6] == pytest.approx(
        (2020, 3, 2, 1, 0.5, 0.5)
    )


def test_feed_checks_count_at_the_grain_of_each_rule(spark, tmp_path):
    feeds_dir = write_feeds(
        tmp_path,
        schedules=[
            make_game("g", home_score=1.0),
            make_game("h", home=" a", away="C", home_score=1.0, away_score=0.0),
        ],
        plays=[make_play(1), make_play(1), make_play(2), make_play(1, game_id="stray")],
        teams=[{"team_abbr": "A"}],
        outside_forecasts=[
            {
                "game_id": "g",
                "home_logit": math.inf,
                "home_points": 1.0,
                "away_points": 1.0,
            }
        ],
    )
    assert {
        row.rule: (row.n_checked, row.n_failed)
        for row in feeds.feed_checks(spark, feeds_dir).collect()
    } == {
        "game_id_unique": (2, 0),
        "play_key_unique": (3, 1),
        "one_game_per_week": (3, 1),
        "scores_paired": (2, 1),
        "team_listed": (3, 2),
        "plays_have_game": (2, 1),
        "scored_game_has_plays": (1, 1),
        "forecast_finite": (1, 1),
    }


def test_as_of_pricing_ignores_later_quotes_and_normalizes_spread_signs(spark):
    schedule = [
        make_game("open", gameday="2020-09-13"),
        make_game("listed", gameday="2020-09-13", spread_line=7.0),
    ]
    slate = feed(spark, "schedules", schedule).selectExpr(
        "*", "TIMESTAMP '2020-09-12T00:00:00Z' AS priced_at"
    )
    quotes = feed(
        spark,
        "odds_events",
        [make_odds_snapshot(day, "e", at(day), spread=day / 4) for day in (11, 12, 13)],
    )
    team_lookups = feed(spark, "teams"), feed(spark, "team_aliases")
    for signs, expected_spreads in (
        (SpreadSignConventions(schedule=1), [-7, 3]),
        (SpreadSignConventions(odds=1), [7, -3]),
    ):
        priced_df = fill_missing_lines(
            with_event_as_of(slate, quotes, *team_lookups, dt.date(2020, 9, 12), signs)
        )
        assert collect_column(priced_df, "spread_line", "game_id") == expected_spreads


def test_preview_without_market_odds_applies_only_model_probability_bounds(spark):
    rows = [
        (game_id, p, None, None, None)
        for game_id, p in (("c", 0.1), ("b", 0.95), ("a", 0.9))
    ]
    schema = "game_id string, p_model double, p_market_cal double, p_meta double, edge double"
    unpriced_df = create_small_df(spark, rows, schema)
    ranked_df = (
        with_preview_rank(unpriced_df)
        .orderBy("game_id")
        .select("p_meta", "preview_rank")
    )
    assert ranked_df.collect() == [(0.9, 1), (0.95, None), (0.1, 2)]
