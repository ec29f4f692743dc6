"""Handwritten cases for behaviour the reference SQL comparison cannot cover: fallbacks, options and errors."""

import pytest
from matchcast.features import plays, team_weeks
from matchcast.operators.checks import DataCheckError
from matchcast.plans import features
from matchcast.sources.feeds import Feeds
from matchcast.sources.tables import write_table
from tests.support import (
    assert_same_rows,
    collect_column,
    feed,
    make_game,
    make_play,
    write_feeds,
)


def test_game_state_falls_back_to_score_only_if_no_play_has_win_probability(spark):
    score_only_plays = [
        make_play(1, score_differential=7.0),
        make_play(2, score_differential=14.0),
        make_play(3),
    ]

    def collect_game_states(rows):
        flagged_df = plays.get_scrimmage_plays(
            feed(spark, "plays", rows), ["is_close", "is_lead"]
        )
        return [
            (row.is_close, row.is_lead)
            for row in flagged_df.orderBy("play_id").collect()
        ]

    assert collect_game_states(
        [*score_only_plays, make_play(4, play_type="punt", wp=0.5)]
    ) == [(1, 0), (0, 1), (1, 0)]
    assert collect_game_states([*score_only_plays, make_play(4, wp=0.9)]) == [
        (0, 0),
        (0, 0),
        (0, 0),
        (0, 1),
    ]


@pytest.mark.parametrize("gap", [1, 3 * plays.PLAY_IDS_PER_BLOCK])
def test_play_duration_is_non_negative_and_spans_block_boundaries(spark, gap):
    seconds_remaining = [3600.0, 3570.0, 3580.0, None, 3000.0, 2990.0]
    rows = [
        make_play(n * gap, game_seconds_remaining=seconds)
        for n, seconds in enumerate(seconds_remaining)
    ]
    durations_df = plays.get_scrimmage_plays(
        feed(spark, "plays", rows * 2), ["play_sec"]
    )
    assert collect_column(durations_df, "play_sec", "play_id") == [0, 30, 0, 0, 0, 10]


def test_epa_stddev_is_shift_invariant(spark, awkward_dir):
    feeds = Feeds.declared(spark, awkward_dir)
    shifted_df = feeds["plays"].selectExpr("* EXCEPT (epa)", "epa + 123456789 AS epa")
    expected_df, actual_df = (
        team_weeks.compute_side_measures(
            plays_df, feeds["team_aliases"], team_weeks.STDDEV_FILTERS
        )
        for plays_df in (feeds["plays"], shifted_df)
    )
    assert_same_rows(actual_df, expected_df, tolerance=1e-6)


def test_outlier_in_first_row_does_not_affect_stddev_of_other_groups(spark):
    normal_plays = [
        make_play(
            n,
            epa=n % 3 * 1.0,
            game_id=f"g{n // 2}",
            play_type="punt" if n > 2 else "run",
        )
        for n in range(6)
    ]
    outliers = [
        make_play(9, epa=1e9, play_type="no_play", posteam=None),
        make_play(8, epa=-1e12, posteam="X", defteam="Y"),
    ]
    plays_df = feed(spark, "plays", outliers + normal_plays)
    actual_df = team_weeks.weekly_measures(
        plays_df, feed(spark, "team_aliases"), ["epa_sd"]
    )
    assert actual_df.filter("team = 'A'").select(
        "epa_sd", "st_epa_sd"
    ).first() == pytest.approx((1, 1), abs=1e-14)


def test_constant_values_have_zero_stddev(spark):
    rows = [make_play(n, epa=0.1, game_id=f"g{n // 3}") for n in range(7)]
    actual_df = team_weeks.compute_side_measures(
        feed(spark, "plays", rows), feed(spark, "team_aliases"), ["epa_sd"]
    )
    assert collect_column(actual_df, "epa_sd", "side") == [0, 0]


def build_games(spark, folder, schedules, plays=(), **options):
    feeds = Feeds(
        spark, write_feeds(folder / "feeds", schedules=schedules, plays=plays)
    )
    return features.write_games_core(
        feeds, str(folder / "games"), str(folder / "vocabularies"), **options
    )


def test_ties_are_dropped_or_labelled_half_and_rerun_overwrites_table(spark, tmp_path):
    schedule = [
        make_game("a", home_score=24.0, away_score=17.0, temp=1.0, roof=" Dome"),
        make_game("b", home_score=20.0, away_score=20.0, temp=4.0),
        make_game("c"),
        make_game("d", game_type="POST", home_score=0.0, away_score=3.0),
    ]
    with_ties_df = build_games(
        spark, tmp_path, schedule, season_type=None, tie_mode="half"
    )
    assert collect_column(with_ties_df, "y_home", "game_id") == [1, 0.5, None, 0]
    assert collect_column(with_ties_df, "temp", "game_id") == [1, 4, 2.5, 2.5]
    without_ties_df = build_games(spark, tmp_path, schedule)
    flags_df = without_ties_df.select("game_id", "roof_dome", "roof_UNK", "wind")
    assert sorted(flags_df.collect()) == [("a", 1, 0, None), ("c", 0, 1, None)]


def test_scores_fall_back_to_plays_only_if_a_score_column_is_all_null(spark, tmp_path):
    running_score_plays = [
        make_play(9, game_id="a", total_home_score=7.0),
        make_play(2, game_id="a", total_home_score=9.0, total_away_score=3.0),
    ]

    def get_scores(name, schedule):
        feeds = Feeds(
            spark,
            write_feeds(tmp_path / name, schedules=schedule, plays=running_score_plays),
        )
        row = features.labelled_games(feeds).filter("game_id = 'a'").first()
        return row.home_score, row.away_score, row.y_home

    assert get_scores("empty", [make_game("a"), make_game("b", home_score=1.0)]) == (
        7,
        3,
        1,
    )
    assert get_scores(
        "sparse",
        [
            make_game("a"),
            make_game("b", home_score=1.0),
            make_game("c", away_score=1.0),
        ],
    ) == (None, None, None)


def test_games_core_rejects_duplicate_games_and_unknown_tie_modes(spark, tmp_path):
    completed_game = make_game("a", home_score=1.0, away_score=0.0)
    with pytest.raises(DataCheckError, match="repeats game_id"):
        build_games(spark, tmp_path, [completed_game, completed_game])
    with pytest.raises(ValueError, match="tie_mode"):
        build_games(spark, tmp_path, [completed_game], tie_mode="replay")
    assert not (tmp_path / "vocabularies").exists()


def test_game_rows_require_games_table_with_scores(spark, tmp_path):
    unplayed_path = str(tmp_path / "games")
    write_table(feed(spark, "schedules", [make_game("a")]), unplayed_path)
    with pytest.raises(DataCheckError, match="has a score"):
        features.write_game_rows(
            spark,
            [str(tmp_path / "absent"), unplayed_path],
            *[unplayed_path] * 5,
            str(tmp_path / "out"),
        )


def test_injury_counts_tolerate_column_aliases_and_missing_columns(
    spark, tmp_path, caplog
):
    folder = write_feeds(tmp_path / "feeds")

    def collect_injury_counts(name, csv_text):
        (tmp_path / f"{name}.csv").write_text(csv_text)
        feeds = Feeds(
            spark,
            folder,
            seasons=[2019, 2020],
            paths={"injuries": str(tmp_path / f"{name}.csv")},
        )
        return (
            features.write_injury_counts(feeds, str(tmp_path / name))
            .select("team", "out_doubtful_qb")
            .collect()
        )

    assert collect_injury_counts(
        "renamed", "year,week,club_code,pos,game_status\n2020,1,a,QB,Out\n"
    ) == [("A", 1)]
    assert "unavailable for seasons [2019]" in caplog.text
    assert collect_injury_counts(
        "no_status", "season,week,team,position\n2020,1,A,QB\n"
    ) == [("A", 0)]
    assert collect_injury_counts("no_keys", "season,team,status\n2020,A,Out\n") == []
