"""Point-in-time game rows, using only data known before a game's week, for leakage-free backtests and live picks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.config import SIDES, TEAM_WEEK_KEY, WEEK_KEY
from matchcast.features.form import compute_prior_rolling_means
from matchcast.features.game_rows import PASSER_RENAMES, attach_team_tables
from matchcast.features.games import with_weather_and_altitude
from matchcast.features.injuries import IS_ABSENT_QUARTERBACK, absences_by_unit
from matchcast.features.passers import passer_form_before
from matchcast.features.team_weeks import BOTH_SIDES, column_of
from matchcast.functions.dates import iso_date, to_utc_date
from matchcast.operators.lookups import aggregate_as_lookup
from matchcast.operators.sides import join_sides, prefix_home_away, unpivot_sides

EFFICIENCY_RATES = ("pass_epa_pp", "rush_epa_pp", "off_sr")
EFFICIENCY_METRICS = [
    column_of(side, rate) for side in BOTH_SIDES for rate in EFFICIENCY_RATES
]


def compute_efficiency_form(weekly_rates: DataFrame, win_rates: DataFrame) -> DataFrame:
    """Combine rolling efficiency means with win rates, the strongest indicators of team strength.

    Early-week nulls are left for the model to impute.
    """
    return compute_prior_rolling_means(
        win_rates, weekly_rates, EFFICIENCY_METRICS
    ).join(win_rates, TEAM_WEEK_KEY)


def count_pregame_absences(injury_reports: DataFrame, games: DataFrame) -> DataFrame:
    """Count absences per unit and ``qb_out_count`` from reports last modified before the team's game day (UTC).

    The cutoff is the date of the team's first game that week, falling back to the week's earliest game date. If the
    week has no valid date, all timestamped reports are excluded. Reports without a timestamp are always included.
    """
    dated_games = games.withColumn("day", iso_date("gameday"))
    # One row per calendar week, so safe to broadcast.
    week_starts = F.broadcast(
        dated_games.groupBy(*WEEK_KEY).agg(F.expr("min(day) AS week_start"))
    )
    team_games = unpivot_sides(dated_games, [*WEEK_KEY, "day"], ["team"])
    game_days = aggregate_as_lookup(
        team_games, TEAM_WEEK_KEY, F.expr("min(day) AS game_day")
    )
    is_before_cutoff = F.isnull("date_modified") | (
        to_utc_date("date_modified") < F.coalesce("game_day", "week_start")
    )
    pregame_reports = (
        injury_reports.join(game_days, TEAM_WEEK_KEY)
        .join(week_starts, WEEK_KEY)
        .filter(is_before_cutoff)
    )
    return absences_by_unit(
        pregame_reports, F.expr(f"count_if({IS_ABSENT_QUARTERBACK}) AS qb_out_count")
    )


def compute_listed_starter_form(games: DataFrame, passers: DataFrame) -> DataFrame:
    """Compute passer form per ``season, week, qb_id`` for the quarterbacks listed in ``games``."""
    passer_form = passer_form_before(unpivot_sides(games, WEEK_KEY, ["qb_id"]), passers)
    return passer_form.withColumnsRenamed(
        {old: new for old, new in PASSER_RENAMES.items() if old != "qb_id"}
    )


def build_pregame_rows(
    games: DataFrame,
    team_features: DataFrame,
    absences: DataFrame,
    rest_travel: DataFrame,
    starter_form: DataFrame,
    teams: DataFrame,
) -> DataFrame:
    """Build one row per game, played or not, with no leakage from plays, scores or lines of its own or a later week.

    ``games`` comes from ``with_backfilled_personnel``: the starter is the quarterback on the schedule, or the
    team's last known one, not the game's actual leading passer.
    """
    games_with_starters = join_sides(
        with_weather_and_altitude(games, teams), starter_form, entity="qb_id"
    )
    team_tables = {
        "team_features": team_features,
        "absences": absences,
        "rest_travel": rest_travel,
    }
    helper_cols = prefix_home_away(
        ["last_qb_id", "last_coach", "qb_id_filled", "coach_filled", "qb_out_count"]
    )
    qb_exprs = []
    for side in SIDES:
        qb_exprs += [
            f"{side}_qb_id AS {side}_starter_id",
            f"int({side}_qb_id IS DISTINCT FROM {side}_last_qb_id) AS {side}_qb_changed",
            f"coalesce({side}_qb_out_count, 0) AS {side}_qb_out_count",
            f"IF({side}_qb_out_count > 0, 1, 0) AS {side}_qb_is_out",
        ]
    game_rows = attach_team_tables(games_with_starters, team_tables, may_repeat=False)
    return game_rows.selectExpr(f"* EXCEPT ({', '.join(helper_cols)})", *qb_exprs)
