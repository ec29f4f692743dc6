"""Schema definitions for the input feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedSchema:
    """A feed's column types, required columns and accepted column aliases."""

    columns: Mapping[str, str]
    required: tuple[str, ...]
    synonyms: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def names_for(self, column: str) -> tuple[str, ...]:
        """Return the column's name followed by its aliases, in order of preference."""
        return (column, *self.synonyms.get(column, ()))


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


def bookmakers_type(string_type: str = "string", numeric_type: str = "double") -> str:
    """Return the DDL type of one game's nested bookmaker odds. Element order matters in all three arrays."""
    outcomes = (
        f"array<struct<name:{string_type},price:{numeric_type},point:{numeric_type}>>"
    )
    markets = f"array<struct<key:{string_type},last_update:{string_type},outcomes:{outcomes}>>"
    return (
        f"array<struct<key:{string_type},last_update:{string_type},markets:{markets}>>"
    )


SCHEDULES = FeedSchema(
    _parse_column_types("""
        game_id string, season int, week int, game_type string, gameday string, weekday string, gametime string,
        home_team string, home_score double, home_rest int, home_qb_id string, home_coach string,
        home_moneyline double,
        away_team string, away_score double, away_rest int, away_qb_id string, away_coach string,
        away_moneyline double,
        spread_line double, total_line double, div_game int, roof string, surface string, temp double,
        wind double, game_weather string
    """),
    required=("game_id", "season", "week", "game_type", "home_team", "away_team"),
    synonyms={
        "gameday": ("game_date", "start_time"),
        "home_score": ("home_points",),
        "away_score": ("away_points",),
        "game_weather": ("weather",),
    },
)

PLAYS = FeedSchema(
    _parse_column_types("""
        game_id string, play_id bigint, season int, week int, season_type string, game_date string,
        posteam string, defteam string, drive int, down int, yardline_100 double, game_seconds_remaining double,
        play_type string, yards_gained double, air_yards double, epa double, success double, wp double,
        score_differential double, total_home_score double, total_away_score double,
        qb_dropback int, qb_kneel int, qb_spike int, two_point_attempt int, fumble int, fumble_lost int,
        interception int, sack int, qb_hit int, pressure int, first_down int,
        pass double, rush double, pass_touchdown double, rush_touchdown double, penalty double,
        penalty_yards double, offense_formation string, motion string, passer_player_id string,
        passer_player_name string, field_goal_result string, kick_distance double, play_note string,
        published_at timestamp
    """),
    required=("game_id", "play_id", "season", "week", "posteam", "defteam", "epa"),
)

INJURIES = FeedSchema(
    _parse_column_types("""
        season int, week int, team string, position string, status string, player_name string, gsis_id string,
        date_modified timestamp
    """),
    required=("season", "week", "team"),
    synonyms={
        "season": ("year",),
        "team": ("team_abbr", "club_code"),
        "position": ("pos", "gsis_pos"),
        "status": ("injury_status", "game_status"),
    },
)


def _build_updates_schema(base_schema: FeedSchema) -> FeedSchema:
    metadata_columns = _parse_column_types("update_id bigint, pulled_at timestamp")
    return FeedSchema(
        {**metadata_columns, **base_schema.columns},
        (*metadata_columns, *base_schema.required),
        base_schema.synonyms,
    )


FEED_SCHEMAS = {
    "schedules": SCHEDULES,
    "plays": PLAYS,
    "injuries": INJURIES,
    "schedule_updates": _build_updates_schema(SCHEDULES),
    "play_updates": _build_updates_schema(PLAYS),
    "teams": FeedSchema(
        _parse_column_types(
            "team_abbr string, team_name string, tz_offset int, high_altitude int"
        ),
        required=("team_abbr",),
    ),
    "team_aliases": FeedSchema(
        _parse_column_types("alias_abbr string, team_abbr string"),
        required=("alias_abbr", "team_abbr"),
    ),
    "odds_events": FeedSchema(
        _parse_column_types("""
            snapshot_id bigint, fetched_at timestamp, event_id string, commence_time string, home_team string,
            away_team string
        """) | {"bookmakers": bookmakers_type()},
        required=(
            "snapshot_id",
            "fetched_at",
            "event_id",
            "home_team",
            "away_team",
            "bookmakers",
        ),
    ),
    "odds_responses": FeedSchema(
        _parse_column_types(
            "response_id bigint, fetched_at timestamp, http_status int, body string"
        ),
        required=("response_id", "http_status", "body"),
    ),
    "injury_files": FeedSchema(
        _parse_column_types("file_id bigint, file_name string, content string"),
        required=("file_id", "content"),
    ),
    "outside_forecasts": FeedSchema(
        _parse_column_types(
            "game_id string, home_logit double, home_points double, away_points double"
        ),
        required=("game_id", "home_logit"),
    ),
}
