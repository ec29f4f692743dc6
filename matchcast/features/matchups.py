"""Matchup features: comparisons of home and away team form, and an upset propensity score."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchcast.operators.columns import find_first_column, quoted
from matchcast.operators.packing import column_sql_by_name


@dataclass(frozen=True)
class Comparison:
    """``left`` minus (or plus) ``right``. Each operand resolves to its first candidate column present in the table."""

    left: tuple[str, ...]
    right: tuple[str, ...]
    operator: str = "-"
    nulls_as_zero: bool = False
    if_absent: str = "double(NULL)"

    def sql(self, column_exprs: dict[str, str], strict: bool) -> str | None:
        """Return the comparison as SQL. With ``strict``, return None if either operand's first candidate is missing."""
        operands = [
            find_first_column(column_exprs, names[:1] if strict else names)
            for names in (self.left, self.right)
        ]
        if strict and None in operands:
            return None
        terms = [column_exprs[name] if name else self.if_absent for name in operands]
        return f" {self.operator} ".join(
            f"coalesce({term}, 0D)" if self.nulls_as_zero else term for term in terms
        )


def _form_columns(*metrics: str) -> tuple[str, ...]:
    """Return candidate columns in priority order: each metric's 8-game mean, then the raw metric."""
    return tuple(name for metric in metrics for name in (f"{metric}_l8", metric))


def _compare_home_to_away(*metrics: str, **kwargs) -> Comparison:
    home_cols, away_cols = (
        _form_columns(*(f"{side}_{metric}" for metric in metrics))
        for side in ("home", "away")
    )
    return Comparison(home_cols, away_cols, **kwargs)


def _compare_offence_to_defence(metric: str, conceded: str = "") -> Comparison:
    return Comparison(
        _form_columns(f"home_{metric}"), _form_columns(f"away_def_{metric}{conceded}")
    )


def _compare_trends(metric: str) -> Comparison:
    return Comparison(
        (f"home_{metric}_trend",), (f"away_def_{metric}_trend",), if_absent="0D"
    )


def _shrunk_rate_columns(rate: str) -> tuple[str, ...]:
    return (*_form_columns(f"{rate}_shr"), rate)


def _home_away_diff(column: str) -> Comparison:
    return Comparison((f"home_{column}",), (f"away_{column}",), nulls_as_zero=True)


_EFFICIENCY_MISMATCHES = {
    "pass_mismatch": _compare_offence_to_defence("pass_epa_pp"),
    "rush_mismatch": _compare_offence_to_defence("rush_epa_pp"),
    "momentum_mismatch_pass": _compare_trends("pass_epa_pp"),
    "momentum_mismatch_rush": _compare_trends("rush_epa_pp"),
    "explosive_pass_mismatch": _compare_offence_to_defence("exp_pass_rate"),
    "explosive_run_mismatch": _compare_offence_to_defence("exp_run_rate"),
    "third_down_pass_mismatch": Comparison(
        _shrunk_rate_columns("home_sr_3d_pass"), _form_columns("away_def_sr_3d_pass")
    ),
    "third_down_run_mismatch": Comparison(
        _shrunk_rate_columns("home_sr_3d_run"), _form_columns("away_def_sr_3d_run")
    ),
}

MATCHUPS = {
    **_EFFICIENCY_MISMATCHES,
    "pressure_mismatch": Comparison(
        _form_columns("away_def_pressure_rate"),
        _form_columns("home_pressure_rate_allowed"),
    ),
    "def_pressure_edge": Comparison(
        _form_columns("home_def_pressure_rate"),
        _form_columns("away_pressure_rate_allowed"),
    ),
    "motion_mismatch": _compare_offence_to_defence("motion_rate", conceded="_allowed"),
    "def_tempo_edge": Comparison(
        _form_columns("home_def_tempo_vs_avg_allowed", "home_def_tempo_pace_allowed"),
        _form_columns("away_tempo_vs_avg", "away_tempo_pace"),
    ),
    "st_mismatch": _compare_offence_to_defence("st_epa_mean"),
    "tempo_mismatch": _compare_home_to_away("tempo_vs_avg", "tempo_pace"),
    "time_pos_eff_mismatch": _compare_home_to_away("time_pos_eff"),
    "comeback_mismatch": _compare_home_to_away("trailing_sr"),
    "kicker_edge_4055": Comparison(
        _shrunk_rate_columns("home_k_fg4055_rate"),
        _shrunk_rate_columns("away_k_fg4055_rate"),
    ),
}

COMPOSITES = {
    "explosive_reliance_sum": _compare_home_to_away(
        "exp_rate", operator="+", nulls_as_zero=True
    ),
    "volatility_sum": _compare_home_to_away("epa_sd", operator="+", nulls_as_zero=True),
    "turnover_luck_gap": _compare_home_to_away("fum_luck", nulls_as_zero=True),
}
UPSET_COLUMNS = [*COMPOSITES, "upset_propensity"]

STRICT_MATCHUPS = {
    "rest_diff": _home_away_diff("rest_days"),
    "east_travel_diff": _home_away_diff("east_travel"),
    "west_travel_diff": _home_away_diff("west_travel"),
    **_EFFICIENCY_MISMATCHES,
    "st_mismatch": MATCHUPS["st_mismatch"],
    "kicker_edge_4055": _compare_home_to_away("k_fg4055_rate"),
}

# A gap in either direction in these features makes an upset more likely.
UPSET_GAP_COLUMNS = (
    "turnover_luck_gap",
    "momentum_mismatch_pass",
    "momentum_mismatch_rush",
    "pressure_mismatch",
)


def get_required_team_columns(features: Iterable[str]) -> set[str]:
    """Return the team-week columns, without the home/away prefix, that these matchups or composites may read."""
    comparisons = [(MATCHUPS | COMPOSITES)[feature] for feature in features]
    return {
        name.split("_", 1)[1]
        for comparison in comparisons
        for name in (*comparison.left, *comparison.right)
    }


def with_matchups(games: DataFrame, strict: bool = False) -> DataFrame:
    """Add the matchups, the composites and ``upset_propensity`` to games that have home and away features.

    The ``strict`` variant also compares rest and travel, never falls back to another column, and omits any
    feature whose input columns are missing.
    """
    column_exprs = column_sql_by_name(games)
    comparisons = (STRICT_MATCHUPS if strict else MATCHUPS) | COMPOSITES
    feature_exprs = {
        name: sql
        for name, comparison in comparisons.items()
        if (sql := comparison.sql(column_exprs, strict))
    }
    gap_exprs = [
        f"coalesce(abs({feature_exprs[name]}), 0D)"
        for name in UPSET_GAP_COLUMNS
        if name in feature_exprs
    ]
    feature_exprs["upset_propensity"] = " + ".join(
        [f"greatest({feature_exprs.get('volatility_sum', '0D')}, 0D)", *gap_exprs]
    )
    replaced_cols = ", ".join(
        quoted(name) for name in feature_exprs if name in column_exprs
    )
    return games.selectExpr(
        f"* EXCEPT ({replaced_cols})" if replaced_cols else "*",
        *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
    )
