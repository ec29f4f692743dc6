"""Queries that aggregate plays into team-week metrics and rolling form features."""

from pyspark.sql import DataFrame, SparkSession

from matchcast.config import TEAM_WEEK_KEY
from matchcast.features import team_weeks
from matchcast.features.adjustments import (
    FUMBLE_LUCK_SQL,
    FUMBLE_TOTALS,
    SHRINKAGE_TOTALS,
    SHRUNK_RATES,
    with_relative_tempo,
    with_shrunk_rates,
)
from matchcast.features.form import compute_form_by_metric
from matchcast.features.plays import PLAY_FLAGS, PLAY_KEY, get_scrimmage_plays
from matchcast.operators.columns import non_key_columns
from matchcast.operators.league_means import with_pregame_means
from matchcast.plans import features
from matchcast.runtime import checkpoint_to_shared_dir, make_unique_path
from matchcast.sources.feeds import Feeds


def _load_plays_and_aliases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    feeds = Feeds.declared(spark, data_dir)
    return feeds["plays"], feeds["team_aliases"]


def scrimmage_play_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard pass and run plays with situation, explosiveness and formation flags and elapsed clock time."""
    measure_cols = [
        name
        for name in (*PLAY_FLAGS, "pressure_events", "play_sec")
        if name != "is_run"
    ]
    return get_scrimmage_plays(
        Feeds.declared(spark, data_dir)["plays"], measure_cols
    ).select(*PLAY_KEY, *measure_cols)


def team_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 31 scrimmage-play totals per team and week, for offence and defence."""
    return team_weeks.compute_side_measures(
        *_load_plays_and_aliases(spark, data_dir), team_weeks.TOTALS
    )


def team_week_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 23 efficiency, turnover, formation and tempo rates per team and week, for offence and defence."""
    return team_weeks.compute_side_measures(
        *_load_plays_and_aliases(spark, data_dir), team_weeks.RATES
    )


def epa_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly standard deviation of EPA for each offence and defence, overall and by play type."""
    return team_weeks.compute_side_measures(
        *_load_plays_and_aliases(spark, data_dir), team_weeks.STDDEV_FILTERS
    )


def special_teams_and_kicking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly special-teams value for and against each team, and its field-goal stats from 40 to 55 yards."""
    return team_weeks.compute_special_teams_stats(
        *_load_plays_and_aliases(spark, data_dir)
    )


def shrunk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink six noisy weekly offence rates towards their season means and compute fumble luck."""
    plays_df, aliases_df = _load_plays_and_aliases(spark, data_dir)
    offence_df = team_weeks.compute_side_measures(
        plays_df, aliases_df, [*SHRINKAGE_TOTALS, *FUMBLE_TOTALS], sides=["off"]
    )
    field_goals_df = plays_df.filter("play_type = 'field_goal'")
    kicking_df = team_weeks.compute_special_teams_stats(
        field_goals_df, aliases_df
    ).select(*TEAM_WEEK_KEY, "k_fg4055_att", "k_fg4055_made")
    shrunk_df = with_shrunk_rates(
        checkpoint_to_shared_dir(offence_df.join(kicking_df, TEAM_WEEK_KEY, "left"))
    )
    prior_cols = [rate.prior for rate in SHRUNK_RATES.values()]
    return shrunk_df.selectExpr(
        *TEAM_WEEK_KEY,
        *(f"{name}_shr" for name in SHRUNK_RATES),
        *prior_cols,
        FUMBLE_LUCK_SQL,
    )


def pregame_shrunk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink third-down passing and interception rates towards a prior computed from earlier weeks only."""
    rates = {name: SHRUNK_RATES[name] for name in ("sr_3d_pass", "int_rate")}
    total_cols = [total for rate in rates.values() for total in (rate.x, rate.n)]
    offence_df = checkpoint_to_shared_dir(
        team_weeks.compute_side_measures(
            *_load_plays_and_aliases(spark, data_dir), total_cols, sides=["off"]
        )
    )
    stack_args = ", ".join(
        f"'{name}', {rate.n}, double({rate.x}), {rate.prior}, {name}_shr"
        for name, rate in rates.items()
    )
    return with_shrunk_rates(offence_df, list(rates), with_pregame_means).selectExpr(
        *TEAM_WEEK_KEY,
        f"stack({len(rates)}, {stack_args}) AS (metric, n, x, prior, shrunk)",
    )


def relative_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's and defence's pace relative to the league mean for the same week."""
    pace_df = team_weeks.weekly_rates(
        *_load_plays_and_aliases(spark, data_dir), ["tempo_pace"]
    )
    return with_relative_tempo(checkpoint_to_shared_dir(pace_df))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling passing and rushing form, for offence and defence, before every week it played."""
    weekly_rates_df = checkpoint_to_shared_dir(
        team_weeks.weekly_rates(
            *_load_plays_and_aliases(spark, data_dir), ["pass_epa_pp", "rush_epa_pp"]
        )
    )
    return compute_form_by_metric(
        weekly_rates_df, non_key_columns(weekly_rates_df, TEAM_WEEK_KEY)
    )


def team_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 380 team-week features: totals, rates, shrunk rates, form and win rate."""
    return features.write_team_week_features(
        Feeds(spark, data_dir), make_unique_path(spark, "team_week_features")
    )


def team_week_features_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 48 rolling offence and defence features from all regular-season plays."""
    return features.write_compact_features(
        Feeds(spark, data_dir), make_unique_path(spark, "compact_features")
    )
