"""Build the game table from the schedule: outcome labels, venue and weather features, and shared filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.config import FIXTURE_COLUMNS, REGULAR_SEASON, SIDES
from matchcast.features.teams import canonicalize_game_teams
from matchcast.functions.dates import kickoff_hour
from matchcast.functions.numeric import flag
from matchcast.functions.text import contains_any
from matchcast.operators.one_hot import level
from matchcast.operators.ranking import last_non_null

TIE_MODES = ("drop", "half")
VENUE_COLUMNS = ("roof", "surface")
MEDIAN_IMPUTED_COLUMNS = ("temp", "wind")
BETTING_LINE_COLUMNS = ("home_moneyline", "away_moneyline", "spread_line", "total_line")

# Local kickoff hours that count as prime time, and the word stems that indicate precipitation and snow.
PRIME_TIME_HOURS = (20, 21)
PRECIPITATION_WORDS = ("rain", "shower", "drizzle", "storm", "precip")
SNOW_WORDS = ("snow", "sleet", "flurr", "blizzard", "hail")

HAS_BOTH_SCORES = "home_score IS NOT NULL AND away_score IS NOT NULL"


def filter_season_type(
    schedules: DataFrame, season_type: str | None = REGULAR_SEASON
) -> DataFrame:
    """Filter games to one season type, or return all games if ``season_type`` is None or empty."""
    return (
        schedules.filter(F.col("game_type") == season_type)
        if season_type
        else schedules
    )


def drop_ties(games: DataFrame) -> DataFrame:
    """Drop tied games. Unplayed games are kept."""
    return games.filter("(home_score = away_score) IS NOT TRUE")


def modelled_games(schedules: DataFrame) -> DataFrame:
    """Return the games used for modelling: regular-season games, played or not, excluding ties."""
    return drop_ties(filter_season_type(schedules))


def get_decided_games(schedules: DataFrame) -> DataFrame:
    """Return regular-season games that have a winner, labelled ``y_home``: 1 for a home win, else 0."""
    decided_games = filter_season_type(schedules).filter("home_score <> away_score")
    return decided_games.withColumn("y_home", F.expr("int(home_score > away_score)"))


def with_outcomes(games: DataFrame) -> DataFrame:
    """Set ``y_home`` (1, 0.5 or 0), ``margin`` and ``total_points``; all are null if either score is null."""
    return games.withColumns(
        {
            "y_home": F.expr("(signum(home_score - away_score) + 1) / 2"),
            "margin": F.expr("home_score - away_score"),
            "total_points": F.expr("home_score + away_score"),
        }
    )


def with_lines(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace the ``BETTING_LINE_COLUMNS`` with those from ``lines``, which must have one row per game."""
    return games.drop(*BETTING_LINE_COLUMNS).join(
        lines.select("game_id", *BETTING_LINE_COLUMNS), "game_id", "left"
    )


def is_prime_time(gametime: Column | str = "gametime") -> Column:
    return flag(kickoff_hour(gametime).isin(*PRIME_TIME_HOURS))


def with_venue_categories(games: DataFrame) -> DataFrame:
    return games.withColumns({name: level(name) for name in VENUE_COLUMNS})


def with_weather_and_altitude(games: DataFrame, teams: DataFrame | None) -> DataFrame:
    """Add ``precip``, ``snow`` and the canonical home team's ``altitude_flag``; each defaults to 0 when unknown."""
    weather = F.col("game_weather") if "game_weather" in games.columns else F.lit("")
    weather_flags = {
        "precip": flag(contains_any(weather, PRECIPITATION_WORDS)),
        "snow": flag(contains_any(weather, SNOW_WORDS)),
    }
    if teams is None:
        return games.withColumns({**weather_flags, "altitude_flag": F.lit(0)})
    high_altitude_teams = teams.filter("high_altitude = 1").selectExpr(
        "team_abbr AS _high_host"
    )
    return (
        games.join(high_altitude_teams, F.expr("home_team = _high_host"), "left")
        .withColumns(
            {**weather_flags, "altitude_flag": F.expr("int(_high_host IS NOT NULL)")}
        )
        .drop("_high_host")
    )


def get_final_scores(plays: DataFrame) -> DataFrame:
    """Return each side's last non-null running score per game. Duplicate plays do not affect the result."""
    return plays.groupBy("game_id").agg(
        *(
            last_non_null(f"total_{side}_score", "play_id").alias(f"plays_{side}_score")
            for side in SIDES
        )
    )


def has_empty_score_column(schedules: DataFrame) -> bool:
    """Return whether either score column is entirely null. The check usually short-circuits on the first rows."""
    if not schedules.filter(HAS_BOTH_SCORES).isEmpty():
        return False
    return not all(
        schedules.selectExpr("count(home_score)", "count(away_score)").first()
    )


def fill_scores_from_plays(schedules: DataFrame, plays: DataFrame) -> DataFrame:
    """Fill null scores with the final scores from the play-by-play data."""
    return (
        schedules.join(get_final_scores(plays), "game_id", "left")
        .withColumns(
            {
                f"{side}_score": F.coalesce(f"{side}_score", f"plays_{side}_score")
                for side in SIDES
            }
        )
        .select(schedules.columns)
    )


def build_labelled_games(
    schedules: DataFrame,
    aliases: DataFrame,
    season_type: str | None = REGULAR_SEASON,
    tie_mode: str = "drop",
) -> DataFrame:
    """Build one row per game with canonical teams, context and outcome. No value depends on any other game.

    Ties are dropped, or kept with the label 0.5 when ``tie_mode`` is 'half'.
    """
    if tie_mode not in TIE_MODES:
        raise ValueError(f"tie_mode must be one of {TIE_MODES}, not {tie_mode!r}")
    games = filter_season_type(schedules, season_type)
    if tie_mode == "drop":
        games = drop_ties(games)
    games = canonicalize_game_teams(games, aliases).withColumn(
        "is_prime", is_prime_time()
    )
    return with_outcomes(
        with_venue_categories(games).selectExpr(
            *FIXTURE_COLUMNS,
            "home_qb_id",
            "away_qb_id",
            "home_coach",
            "away_coach",
            "double(coalesce(home_rest, 0)) - coalesce(away_rest, 0) AS rest_diff",
            "coalesce(div_game, 0) AS is_div",
            "is_prime",
            *MEDIAN_IMPUTED_COLUMNS,
            *VENUE_COLUMNS,
            "gameday",
            "game_weather",
            "home_score",
            "away_score",
        )
    )
