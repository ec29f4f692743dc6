"""League-relative adjustments to team-week features: rate shrinkage, fumble luck and relative tempo."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from matchcast.operators.league_means import (
    LeagueMeansFn,
    with_season_means,
    with_week_means,
)


class Shrinkage(NamedTuple):
    """Parameters of ``(x + k * prior) / (n + k)``, for ``x`` events in ``n`` trials and a prior pseudo-count ``k``."""

    x: str
    n: str
    k: int
    prior: str


# High-variance rates to shrink, each with its prior's weight and column name.
SHRUNK_RATES = {
    "sr_3d_pass": Shrinkage("d3p_succ", "d3p_att", 100, "sr3p"),
    "sr_3d_run": Shrinkage("d3r_succ", "d3r_att", 100, "sr3r"),
    "int_rate": Shrinkage("ints", "n_pass", 300, "intr"),
    "fum_rate": Shrinkage("fum", "n_off_plays", 200, "fumr"),
    "pressure_rate_allowed": Shrinkage(
        "sacks + qb_hits + pressures", "n_pass + sacks", 150, "press"
    ),
    "k_fg4055_rate": Shrinkage("k_fg4055_made", "k_fg4055_att", 10, "kfg"),
}

# Scrimmage totals required to compute the shrunk rates.
SHRINKAGE_TOTALS = (
    "d3p_succ",
    "d3p_att",
    "d3r_succ",
    "d3r_att",
    "ints",
    "n_pass",
    "fum",
    "n_off_plays",
    "sacks",
    "qb_hits",
    "pressures",
)

# Fumble recovery is treated as random (50/50), so losing more than half of all fumbles counts as bad luck.
FUMBLE_TOTALS = ("fum_lost", "fum", "n_off_plays")
FUMBLE_LUCK_SQL = "try_divide(fum_lost - 0.5D * fum, n_off_plays) AS fum_luck"


def with_shrunk_rates(
    team_weeks: DataFrame,
    rates: Sequence[str] = tuple(SHRUNK_RATES),
    with_priors: LeagueMeansFn = with_season_means,
) -> DataFrame:
    """Add ``<rate>_shr`` (null if there are no trials) and its prior, the unweighted mean of all team-week rates."""
    specs = [SHRUNK_RATES[name] for name in rates]
    shrunk_exprs = [
        f"IF({n} > 0, ({x} + {k} * priors[{index}]) / ({n} + {k}), NULL) AS {name}_shr"
        for index, (name, (x, n, k, _)) in enumerate(zip(rates, specs, strict=True))
    ]
    prior_exprs = [
        f"priors[{index}] AS {spec.prior}" for index, spec in enumerate(specs)
    ]
    observed_exprs = [
        f"IF({spec.n} > 0, ({spec.x}) / ({spec.n}), NULL)" for spec in specs
    ]
    return with_priors(team_weeks, observed_exprs, "priors").selectExpr(
        "* EXCEPT (priors)", *shrunk_exprs, *prior_exprs
    )


def with_relative_tempo(team_weeks: DataFrame) -> DataFrame:
    """Add offensive pace and defensive pace allowed, each minus the league mean for the same week."""
    return with_week_means(
        team_weeks, ["tempo_pace", "def_tempo_pace_allowed"], "league_pace"
    ).selectExpr(
        "* EXCEPT (league_pace)",
        "tempo_pace - league_pace[0] AS tempo_vs_avg",
        "def_tempo_pace_allowed - league_pace[1] AS def_tempo_vs_avg_allowed",
    )
