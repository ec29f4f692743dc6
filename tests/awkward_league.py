"""A small league covering the edge cases the feeds allow. All names, odds and malformed text are synthetic.

It includes padded, aliased and empty team codes, a team that plays itself, a team code and a passer that appear in
many games in one week, games that span several play id blocks, duplicates, widespread nulls, invalid dates, category
levels and tokens that collide with reserved values, and corrections that move rows to other teams and seasons.
"""

import datetime as dt
import random

UTC = dt.timezone.utc
WEEKS = [
    (season, week)
    for season in (2017, 2021, 2022, 2023, 2024, 2025)
    for week in (1, 2, 3, 4, 6)
]

# OLD maps to another alias, which must not be resolved transitively.
ALIASES = {"OLD": "BB", "BB": "CC", "DD": "DD", "UNUSED": "AA"}
CODES = [
    "AA",
    " aa\t",
    "OLD",
    "old\n",
    "BB",
    "CC",
    "DD",
    "ée",
    "",
    "NEW",
    "GUEST",
    "GUEST",
    "guest ",
    "GUEST",
]
TEAMS = [
    {
        "team_abbr": "AA",
        "team_name": "St. Ada's  Arrows",
        "tz_offset": 0,
        "high_altitude": 1,
    },
    {
        "team_abbr": "BB",
        "team_name": "Île Bay Bears",
        "tz_offset": -3,
        "high_altitude": 0,
    },
    {"team_abbr": "CC", "team_name": None, "tz_offset": None, "high_altitude": None},
    {"team_abbr": "DD", "team_name": "北京", "tz_offset": -1, "high_altitude": 0},
    {
        "team_abbr": "GUEST",
        "team_name": "Non-League Guests",
        "tz_offset": -2,
        "high_altitude": 0,
    },
]
PASSERS = ["ANY", "ANY", "ANY", "q1", "Q1", "q2 ", "", "<PAD>", None]
COACHES = ["Zoë", "zoe", "\U0001f3c8", "Ａ", 'Al "Ace"\nLee', "<UNK>", None]
MONEYLINES = [-400.0, -150.0, -110.0, -100.0, 0.0, 100.0, 130.0, 320.0, None]
FLAGS = (
    "fumble",
    "fumble_lost",
    "interception",
    "sack",
    "qb_hit",
    "pressure",
    "first_down",
)
COMMON_FLAGS = ("success", "pass", "pass_touchdown", "rush_touchdown", "penalty")


def generate_edge_case_league(seed=7):
    rng = random.Random(seed)
    schedules = [
        _make_game(rng, f"g{season}_{week}_{n}", season, week)
        for season, week in WEEKS
        for n in range(6)
    ]
    schedules += [
        _make_game(rng, f"extra{n}", 2022, 2) | {"away_team": "GUEST"}
        for n in range(12)
    ]
    schedules += [_make_game(rng, "undated", 2025, 9) | {"gameday": "TBD"}]
    played_games = [game for game in schedules if rng.random() < 0.9] + [
        _make_game(rng, "unscheduled", 2023, 3)
    ]
    plays = [
        _make_play(rng, game, play_id)
        for game in played_games
        for play_id in _sample_play_ids(rng)
    ]
    game_events = [
        (game, f"e{rng.randrange(400)}")
        for game in schedules[60:]
        for _ in range(rng.randrange(4))
    ]

    return {
        "schedules": schedules,
        "plays": _with_duplicates(rng, plays) + [plays[40]] * 300,
        "injuries": _with_duplicates(
            rng, [_make_injury_report(rng) for _ in range(700)]
        ),
        "teams": TEAMS,
        "team_aliases": [
            {"alias_abbr": alias, "team_abbr": team} for alias, team in ALIASES.items()
        ],
        "odds_events": _with_duplicates(
            rng,
            [
                _make_odds_snapshot(rng, index, *pair)
                for index, pair in enumerate(game_events * 2)
            ],
        ),
        "schedule_updates": _make_feed_updates(
            rng,
            [
                _make_game(rng, game["game_id"], *rng.choice(WEEKS))
                for game in played_games[-40:] * 2
            ],
        ),
        "play_updates": _make_feed_updates(
            rng,
            [
                _make_play_correction(rng, play)
                for play in rng.sample(plays[len(plays) // 2 :], 60) * 2
            ],
        ),
        "outside_forecasts": [_make_forecast(rng, game) for game in played_games],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _randomly_null(rng, value, null_rate=0.1):
    return None if rng.random() < null_rate else value


def _week_start(season, week):
    return dt.datetime(season, 9, 1, tzinfo=UTC) + dt.timedelta(weeks=week)


def _make_game(rng, game_id, season, week):
    day = _week_start(season, week) + dt.timedelta(
        days=rng.choice([0, 0, 0, 1, 3, 7, 16])
    )
    invalid_dates = [f"{season}-02-30", f"{season}-9-9", f"{day:%Y-%m-%d}\n", None]
    row = {
        "game_id": game_id,
        "season": season,
        "week": week,
        "game_type": rng.choice(["REG"] * 12 + ["POST", "reg"]),
        "gameday": rng.choice([f"{day:%Y-%m-%d}"] * 20 + invalid_dates),
        "gametime": rng.choice(
            [
                "13:00",
                " 20:15",
                "21",
                "20 :5",
                "8:20 PM",
                "020:00",
                "+2:00",
                "TBD",
                "",
                None,
            ]
        ),
        "spread_line": rng.choice([-7.0, -2.5, 0.0, 3.0, 10.5, None]),
        "total_line": _randomly_null(rng, 44.5, 0.4),
        "div_game": rng.choice([0, 1, None]),
        "roof": rng.choice(["dome", " Dome\t", "open", "", None]),
        "surface": rng.choice(["grass", "A.Turf `x`", "it's\nsand", None]),
        "temp": _randomly_null(rng, float(rng.randrange(-10, 95)), 0.3),
        "wind": _randomly_null(rng, rng.random() * 20, 0.3),
        "game_weather": rng.choice(
            [
                "Clear",
                "no RAIN",
                "cold,\nflurries",
                "Snow showers",
                "training day",
                "",
                None,
            ]
        ),
    }
    for side in ("home", "away"):
        row |= {
            f"{side}_team": rng.choice(CODES),
            f"{side}_score": _randomly_null(rng, float(rng.randrange(0, 40, 3)), 0.07),
            f"{side}_rest": _randomly_null(rng, rng.randrange(3, 15)),
            f"{side}_qb_id": rng.choice([*PASSERS, f"rookie{season}"]),
            f"{side}_coach": rng.choice(COACHES),
            f"{side}_moneyline": rng.choice(MONEYLINES),
        }
    return row


def _sample_play_ids(rng):
    ids = range(-40_000, 90_000) if rng.random() < 0.2 else range(1, 400)
    return rng.sample(ids, rng.choice([2, 15, 25, 35]))


def _make_play(rng, game, play_id):
    teams = [game["home_team"], game["away_team"]]
    rng.shuffle(teams)
    play_types = (
        ["pass"] * 8
        + ["run"] * 6
        + ["field_goal"] * 2
        + ["punt", "kickoff", "extra_point", "Pass", "run "]
    )
    start = _week_start(game["season"], game["week"])
    nullable_fields = {
        "game_date": rng.choice([f"{start:%Y-%m-%d}", f"{start:%Y-%m-%d}", "TBD"]),
        "posteam": rng.choice([teams[0], f" {teams[0].lower()}"]),
        "defteam": teams[1],
        "drive": rng.choice([-1, 0, 1, 2, 63, 64, 65, 1_000_000]),
        "down": rng.randint(1, 4),
        "yardline_100": rng.choice([5.0, 20.0, 21.0, 70.0]),
        "game_seconds_remaining": rng.randrange(0, 3601, 45) * 1.0,
        "play_type": rng.choice(play_types),
        "yards_gained": rng.choice([-3.0, 0.0, 9.0, 10.0, 19.0, 20.0]),
        "air_yards": rng.choice([2.0, 19.0, 20.0]),
        "epa": rng.gauss(0, 1.5),
        "wp": rng.choice(
            [0.0, 0.2, 0.5, 0.8, 0.9, 1.0, rng.random(), 0.5 + rng.random() * 1e-9]
        ),
        "score_differential": rng.choice([-8.0, -7.0, 0.0, 7.0, 14.0]),
        "total_home_score": rng.choice([game["home_score"], 3.0]),
        "total_away_score": rng.choice([game["away_score"], 50.0]),
        "qb_dropback": int(rng.random() < 0.7),
        "penalty_yards": rng.choice([5.0, 15.0, None]),
        "offense_formation": rng.choice(
            ["SHOTGUN", "No Huddle, Shotgun", "Under Center", "under_center"]
        ),
        "motion": rng.choice(["jet", "", " \t\n"]),
        "passer_player_id": rng.choice(PASSERS),
        "passer_player_name": rng.choice(["A.Lee", "A. Lee", "Ä.Lee"]),
        "field_goal_result": rng.choice(["made", "MADE", "made ", "missed"]),
        "kick_distance": rng.choice([39.0, 40.0, 48.0, 55.0, 56.0]),
        **{name: int(rng.random() < 0.15) for name in FLAGS},
        **{
            name: int(rng.random() < 0.03)
            for name in ("qb_kneel", "qb_spike", "two_point_attempt")
        },
        **{name: float(rng.random() < 0.4) for name in COMMON_FLAGS},
    }
    return {
        name: _randomly_null(rng, value, 0.08)
        for name, value in nullable_fields.items()
    } | {
        "game_id": game["game_id"],
        "play_id": play_id,
        "season": game["season"],
        "week": game["week"] + (rng.random() < 0.02),
        "season_type": "POST" if game["game_type"] == "POST" else "REG",
        "published_at": start + dt.timedelta(hours=rng.choice([20, 71, 72, 75, 400])),
    }


def _make_play_correction(rng, play):
    game = _make_game(
        rng, play["game_id"], rng.choice([play["season"]] * 5 + [2022]), play["week"]
    )
    return _make_play(rng, game, play["play_id"] + rng.choice([0, 0, 100_000]))


def _make_feed_updates(rng, rows):
    update_ids = rng.sample(range(10_000), len(rows))
    timestamps = [dt.datetime(2025, 10, rng.randint(1, 2), tzinfo=UTC) for _ in rows]
    updates = [
        row | {"update_id": update_id, "pulled_at": pulled_at}
        for row, update_id, pulled_at in zip(rows, update_ids, timestamps, strict=True)
    ]
    return _with_duplicates(rng, updates)


def _make_injury_report(rng):
    season, week = rng.choice(WEEKS)
    return {
        "season": season,
        "week": week,
        "team": _randomly_null(rng, rng.choice(CODES)),
        "position": rng.choice(
            [
                "QB",
                "qb",
                " QB",
                "ot",
                "EDGE\n",
                "TE",
                "FB",
                "OLB",
                "S",
                "LS",
                "ATH",
                "",
                None,
            ]
        ),
        "status": rng.choice(
            ["Out", "OUT", "Out ", "doubtful", "Questionable", "", None]
        ),
        "gsis_id": rng.choice(["p1", "p2", "P1", None]),
        "date_modified": _randomly_null(
            rng,
            _week_start(season, week)
            + dt.timedelta(hours=rng.choice([-47, -47, 2, 100])),
        ),
    }


def _make_full_name(rng, code):
    team = ALIASES.get(code.strip().upper(), code.strip().upper())
    name = (
        next((row["team_name"] for row in TEAMS if row["team_abbr"] == team), None)
        or team
    )
    return rng.choice(
        [name, name, name, name.upper(), f" {name}!", _randomly_null(rng, name, 0.3)]
    )


def _make_odds_snapshot(rng, index, game, event_id):
    def make_nullable_list(factory):
        return _randomly_null(
            rng,
            [
                _randomly_null(rng, factory(), 0.03)
                for _ in range(rng.choice([0, 2, 3, 4]))
            ],
        )

    def make_outcome():
        name = _make_full_name(
            rng, rng.choice([game["home_team"], game["away_team"]] * 3 + ["Draw"])
        )
        return {
            "name": name,
            "price": rng.choice(MONEYLINES),
            "point": rng.choice([-3.5, 1.0, 6.5, None]),
        }

    def make_market():
        return {
            "key": rng.choice(["h2h", "h2h", "h2h", "spreads", "totals", "H2H", None]),
            "outcomes": make_nullable_list(make_outcome),
        }

    start = _week_start(game["season"], game["week"])
    kickoff = start + dt.timedelta(
        hours=rng.choice([-49, -48, -6, -2, 0, 2, 6, 17, 48, 49, 72, 120, 216])
    )
    invalid_timestamps = [f"{kickoff:%Y-%m-%d %H:%M}", "TBD", None]
    return {
        "snapshot_id": index * 7919 % 10_007,
        "fetched_at": start + dt.timedelta(hours=rng.choice([-96, -96, -24, 17])),
        "event_id": event_id,
        "commence_time": rng.choice(
            [f"{kickoff:%Y-%m-%dT%H:%M:%SZ}"] * 20 + invalid_timestamps
        ),
        "home_team": _make_full_name(rng, game["home_team"]),
        "away_team": _make_full_name(rng, game["away_team"]),
        "bookmakers": make_nullable_list(
            lambda: {
                "key": rng.choice(["one", "One", "two", None]),
                "markets": make_nullable_list(make_market),
            }
        ),
    }


def _make_forecast(rng, game):
    def maybe_corrupt(value):
        return rng.choice(
            [value] * 25 + [0.0, None, float("nan"), float("inf"), float("-inf")]
        )

    mean_logit = ((game["home_score"] or 0) - (game["away_score"] or 0)) / 25
    return {
        "game_id": game["game_id"],
        "home_logit": maybe_corrupt(
            rng.choice([rng.gauss(mean_logit, 1.5)] * 12 + [1.25, -1.25, 9.0, -30.0])
        ),
        "home_points": maybe_corrupt(rng.choice([rng.uniform(10, 35), 20.25, 20.75])),
        "away_points": maybe_corrupt(rng.uniform(10, 35)),
    }
