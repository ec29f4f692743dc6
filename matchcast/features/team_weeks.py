"""Weekly offence and defence aggregates per team: totals, rates, volatility, special teams and kicking."""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.config import TEAM_WEEK_KEY, WEEK_KEY
from matchcast.features.plays import (
    GAME_BLOCK_KEY,
    PLAY_CONTEXT_COLUMNS,
    PLAY_KEY,
    distinct_plays,
    get_scrimmage_plays,
)
from matchcast.features.teams import canonicalize_team_codes
from matchcast.operators.columns import non_key_columns, struct_sql
from matchcast.operators.moments import (
    merge_moments_sql,
    moments_sql,
    sample_stddev_sql,
)

TEAM_WEEK_SIDE_KEY = [*TEAM_WEEK_KEY, "side"]
TEAM_COLUMN_BY_SIDE = {"off": "posteam", "def": "defteam"}
BOTH_SIDES = tuple(TEAM_COLUMN_BY_SIDE)

# Each total sums the product of the listed play measures; an empty tuple counts plays.
TOTALS = {
    "n_off_plays": (),
    "n_pass": ("is_pass",),
    "n_run": ("is_run",),
    "d3p_att": ("is_d3", "is_pass"),
    "d3r_att": ("is_d3", "is_run"),
    "close_cnt": ("is_close",),
    "lead_cnt": ("is_lead",),
    "trail_cnt": ("is_trail",),
    "fum": ("fumble",),
    "fum_lost": ("fumble_lost",),
    "ints": ("interception",),
    "exp_pass_cnt": ("exp_pass",),
    "exp_run_cnt": ("exp_run",),
    "sacks": ("sack",),
    "qb_hits": ("qb_hit",),
    "pressures": ("pressure",),
    "motion_cnt": ("has_motion",),
    "shotgun_cnt": ("is_shotgun",),
    "under_center_cnt": ("is_under_center",),
    "drive_count": ("drive",),  # a distinct count rather than a sum, see sum_by_team
    "pass_epa_sum": ("epa", "is_pass"),
    "run_epa_sum": ("epa", "is_run"),
    "succ_all": ("success",),
    "pass_succ": ("success", "is_pass"),
    "run_succ": ("success", "is_run"),
    "d3p_succ": ("success", "is_d3", "is_pass"),
    "d3r_succ": ("success", "is_d3", "is_run"),
    "close_succ": ("success", "is_close"),
    "lead_succ": ("success", "is_lead"),
    "trail_succ": ("success", "is_trail"),
    "play_sec": ("play_sec",),
}


class Rate(NamedTuple):
    """``scale * numerator / denominator``, where both terms are sums of totals; null if the denominator is zero."""

    numerator: str
    denominator: str
    scale: int = 1

    @property
    def totals(self) -> list[str]:
        return f"{self.numerator} + {self.denominator}".split(" + ")

    @property
    def sql(self) -> str:
        return f"try_divide({self.scale} * ({self.numerator}), {self.denominator})"


RATES = {
    "pass_epa_pp": Rate("pass_epa_sum", "n_pass"),
    "rush_epa_pp": Rate("run_epa_sum", "n_run"),
    "off_sr": Rate("succ_all", "n_off_plays"),
    "pass_sr": Rate("pass_succ", "n_pass"),
    "rush_sr": Rate("run_succ", "n_run"),
    "sr_3d_pass": Rate("d3p_succ", "d3p_att"),
    "sr_3d_run": Rate("d3r_succ", "d3r_att"),
    "sr_close": Rate("close_succ", "close_cnt"),
    "sr_leadbig": Rate("lead_succ", "lead_cnt"),
    "trailing_sr": Rate("trail_succ", "trail_cnt"),
    "fum_rate": Rate("fum", "n_off_plays"),
    "fum_lost_rate": Rate("fum_lost", "n_off_plays"),
    "int_rate": Rate("ints", "n_pass"),
    "pressure_rate": Rate("sacks + qb_hits + pressures", "n_pass + sacks"),
    "motion_rate": Rate("motion_cnt", "n_off_plays"),
    "shotgun_rate": Rate("shotgun_cnt", "n_off_plays"),
    "under_center_rate": Rate("under_center_cnt", "n_off_plays"),
    "seconds_per_play": Rate("play_sec", "n_off_plays"),
    "tempo_pace": Rate("n_off_plays", "play_sec", scale=60),
    "time_pos_eff": Rate("play_sec", "drive_count"),
    "exp_pass_rate": Rate("exp_pass_cnt", "n_pass"),
    "exp_run_rate": Rate("exp_run_cnt", "n_run"),
    "exp_rate": Rate("exp_pass_cnt + exp_run_cnt", "n_off_plays"),
}

# Sample standard deviations of EPA, and the play filter for each.
STDDEV_FILTERS = {
    "epa_sd": "true",
    "pass_epa_sd": "is_pass = 1",
    "rush_epa_sd": "is_pass = 0",
}

ALL_MEASURES = (*TOTALS, *RATES, *STDDEV_FILTERS)

# Rates that measure what a side concedes to its opponent; their columns end in '_allowed'.
OFFENCE_ALLOWED_METRICS = ("pressure_rate",)
DEFENCE_ALLOWED_METRICS = (
    "motion_rate",
    "shotgun_rate",
    "under_center_rate",
    "seconds_per_play",
    "tempo_pace",
    "time_pos_eff",
    "trailing_sr",
)

IS_SPECIAL_TEAMS = "play_type IN ('punt', 'kickoff', 'field_goal', 'extra_point')"
KICK_FLAGS = {
    "is_field_goal": "play_type = 'field_goal'",
    "is_long": "play_type = 'field_goal' AND kick_distance BETWEEN 40 AND 55",
    "is_made": "lower(field_goal_result) = 'made'",
}
KICK_TOTALS = {
    "st_n": "1",
    "field_goals": "is_field_goal",
    "tried": "is_long",
    "made": "is_long * is_made",
}

# Drives are tracked in a bitmap of 64-bit words, so a drive that spans two team aliases or two blocks counts once.
DRIVE_BITMAP_INDEX_SQL = "shiftright(drive, 6) AS drive_word"
DRIVE_BITMAP_SQL = "bit_or(shiftleft(1L, drive & 63)) AS drive_bits"


def get_context_columns(sides: Sequence[str]) -> list[str]:
    """Return the columns that identify a play's team-week for the given sides."""
    return [*WEEK_KEY, *(TEAM_COLUMN_BY_SIDE[side] for side in sides)]


def per_play_expr(total_name: str) -> str:
    """Return SQL for one play's contribution to a total."""
    return " * ".join(TOTALS[total_name]) or "1"


def sum_by_team(
    plays: DataFrame,
    aliases: DataFrame,
    totals: Mapping[str, str],
    sides: Sequence[str] = BOTH_SIDES,
    count_drives: bool = False,
    moments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sum SQL expressions over distinct plays per season, week, canonical team and side. Nulls count as 0.

    The expressions in ``moments`` are aggregated into the columns of ``operators.moments`` instead of a sum.

    Plays are pre-aggregated within their partitions, by game and raw team codes. Only those few rows per game are
    exploded by side, joined to the alias table and shuffled, so a hot team key does not cause skew.
    """
    group_keys = [*GAME_BLOCK_KEY, *get_context_columns(sides)]
    agg_exprs = [f"sum({sql}) AS {name}" for name, sql in totals.items()]
    for name, sql in (moments or {}).items():
        agg_exprs += moments_sql(name, sql)
    if count_drives:
        group_keys.append(F.expr(DRIVE_BITMAP_INDEX_SQL))
        agg_exprs.append(DRIVE_BITMAP_SQL)
    partials = plays.groupBy(*group_keys).agg(*map(F.expr, agg_exprs))
    return merge_partials_by_team(
        partials, aliases, totals, sides, count_drives, moments or ()
    )


def merge_partials_by_team(
    partials: DataFrame,
    aliases: DataFrame,
    totals: Collection[str],
    sides: Sequence[str] = BOTH_SIDES,
    count_drives: bool = False,
    moments: Collection[str] = (),
) -> DataFrame:
    """Merge partial sums and moments, keyed by game and raw team codes, into one row per team, week and side.

    This is the final aggregation stage of ``sum_by_team``.
    """
    merge_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in totals]
    merge_exprs += [sql for name in moments for sql in merge_moments_sql(name)]
    side_structs = ", ".join(
        f"struct('{side}' AS side, {TEAM_COLUMN_BY_SIDE[side]} AS team)"
        for side in sides
    )
    side_partials = partials.selectExpr("*", f"inline(array({side_structs}))").filter(
        "team IS NOT NULL"
    )
    team_partials = canonicalize_team_codes(side_partials, aliases, "team")

    if count_drives:
        by_game = team_partials.groupBy(*TEAM_WEEK_SIDE_KEY, "game_id", "drive_word")
        team_partials = by_game.agg(
            F.expr("bit_count(bit_or(drive_bits)) AS drive_count"),
            *map(F.expr, merge_exprs),
        )
        merge_exprs.append("coalesce(sum(drive_count), 0) AS drive_count")
    return team_partials.groupBy(*TEAM_WEEK_SIDE_KEY).agg(*map(F.expr, merge_exprs))


def compute_side_measures(
    plays: DataFrame,
    aliases: DataFrame,
    measures: Collection[str],
    sides: Sequence[str] = BOTH_SIDES,
) -> DataFrame:
    """Compute the requested measures over scrimmage plays per team, week and side.

    Measures are keys of ``TOTALS``, ``RATES`` or ``STDDEV_FILTERS``. Only the play columns they depend on are read
    and shuffled.
    """
    measures = list(dict.fromkeys(measures))
    rates = {name: RATES[name] for name in measures if name in RATES}
    stddevs = [name for name in measures if name in STDDEV_FILTERS]
    required_measures = {
        *measures,
        *(total for rate in rates.values() for total in rate.totals),
    }
    totals = [name for name in TOTALS if name in required_measures]

    play_cols = [
        *get_context_columns(sides),
        *(factor for name in totals for factor in TOTALS[name]),
    ]
    scrimmage_plays = get_scrimmage_plays(
        plays, [*play_cols, "epa", "is_pass"] if stddevs else play_cols
    )
    sum_exprs = {name: per_play_expr(name) for name in totals if name != "drive_count"}
    moments = {name: f"IF({STDDEV_FILTERS[name]}, epa, NULL)" for name in stddevs}
    return derive_measures(
        sum_by_team(
            scrimmage_plays, aliases, sum_exprs, sides, "drive_count" in totals, moments
        ),
        measures,
    )


def derive_measures(aggregates: DataFrame, measures: Collection[str]) -> DataFrame:
    """Derive the requested measures from totals and moments per team, week and side."""
    measure_exprs = {name: rate.sql for name, rate in RATES.items()} | {
        name: sample_stddev_sql(name) for name in STDDEV_FILTERS
    }
    return aggregates.selectExpr(
        *TEAM_WEEK_SIDE_KEY,
        *(f"{measure_exprs.get(name, name)} AS {name}" for name in measures),
    )


def column_of(side: str, measure: str) -> str:
    """Return the column name of a side's measure in a table that has offence and defence in one row."""
    if side == "off":
        return f"{measure}_allowed" if measure in OFFENCE_ALLOWED_METRICS else measure
    return (
        f"def_{measure}_allowed"
        if measure in DEFENCE_ALLOWED_METRICS
        else f"def_{measure}"
    )


def pivot_sides(
    side_measures: DataFrame, name_fn: Callable[[str, str], str] = column_of
) -> DataFrame:
    """Pivot offence and defence into one row per team-week. The columns of a side without plays are null."""
    measures = non_key_columns(side_measures, TEAM_WEEK_SIDE_KEY)
    pivoted = (
        side_measures.selectExpr(
            *TEAM_WEEK_SIDE_KEY, f"{struct_sql(measures)} AS measures"
        )
        .groupBy(*TEAM_WEEK_KEY)
        .agg(
            *(
                F.expr(
                    f"first(measures) FILTER (WHERE side = '{side}') AS {side}_measures"
                )
                for side in BOTH_SIDES
            )
        )
    )
    return pivoted.selectExpr(
        *TEAM_WEEK_KEY,
        *(
            f"{side}_measures.{name} AS {name_fn(side, name)}"
            for side in BOTH_SIDES
            for name in measures
        ),
    )


def compute_special_teams_stats(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute special-teams EPA for and against, and 40- to 55-yard field goal stats, per team-week."""
    flag_exprs = [
        f"int({condition}) AS {name}" for name, condition in KICK_FLAGS.items()
    ]
    kicks = distinct_plays(
        plays.filter(IS_SPECIAL_TEAMS).selectExpr(
            *PLAY_KEY, *PLAY_CONTEXT_COLUMNS, "epa", *flag_exprs
        )
    )
    return pivot_kicking_by_week(
        sum_by_team(kicks, aliases, KICK_TOTALS, moments={"st_epa": "epa"})
    )


def pivot_kicking_by_week(aggregates: DataFrame) -> DataFrame:
    """Derive one row of stats per team-week from the ``KICK_TOTALS`` and ``st_epa`` moments per team, week and side."""
    side_measures = aggregates.selectExpr(
        *TEAM_WEEK_SIDE_KEY,
        "st_n",
        "st_epa_mean",
        f"{sample_stddev_sql('st_epa')} AS st_epa_sd",
        "IF(field_goals > 0, tried, NULL) AS k_fg4055_att",
        "IF(field_goals > 0, made, NULL) AS k_fg4055_made",
        "try_divide(made, tried) AS k_fg4055_rate",
    )
    special_teams_cols = ["st_n", "st_epa_mean", "st_epa_sd"]
    kicking_cols = ["k_fg4055_att", "k_fg4055_made", "k_fg4055_rate"]
    return pivot_sides(side_measures).select(
        *TEAM_WEEK_KEY,
        *special_teams_cols,
        *(column_of("def", name) for name in special_teams_cols),
        *kicking_cols,
    )


def weekly_rates(
    plays: DataFrame, aliases: DataFrame, measures: Collection[str]
) -> DataFrame:
    """Return one row per team-week with the requested measures for both offence and defence."""
    return pivot_sides(compute_side_measures(plays, aliases, measures))


def weekly_measures(
    plays: DataFrame, aliases: DataFrame, measures: Collection[str] = ALL_MEASURES
) -> DataFrame:
    """Return offence, defence, special-teams and kicking measures for every team-week that has scrimmage plays."""
    return weekly_rates(plays, aliases, measures).join(
        compute_special_teams_stats(plays, aliases), TEAM_WEEK_KEY, "left"
    )
