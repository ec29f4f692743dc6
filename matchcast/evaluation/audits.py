"""Data quality audits for the source feeds and derived tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.config import DEFAULT_SPLIT, TEAM_WEEK_KEY, WEEK_KEY, SeasonSplit
from matchcast.features.games import (
    HAS_BOTH_SCORES,
    BETTING_LINE_COLUMNS,
    get_final_scores,
    filter_season_type,
)
from matchcast.features.plays import PLAY_KEY
from matchcast.features.schedule import with_backfilled_personnel
from matchcast.features.teams import canonicalize_team_codes
from matchcast.features.vocabulary import TOKEN_COLUMNS
from matchcast.models.scaling import feature_array, get_feature_groups
from matchcast.operators.columns import quoted
from matchcast.operators.ordering import exact_percentiles
from matchcast.operators.sides import unpivot_sides
from matchcast.runtime import checkpoint_to_shared_dir
from matchcast.sources.tables import union_by_name

PERCENTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_500
# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a standard error of 0.8%.
SKETCH_PRECISION = 14


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's data type, row count, null count and null fraction, computed in a single scan."""
    non_null_counts = ", ".join(f"count({quoted(column)})" for column in df.columns)
    names, types = (
        ", ".join(f"'{value}'" for value in values)
        for values in zip(*df.dtypes, strict=True)
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"array({non_null_counts}) AS known")
        .selectExpr(
            "n_rows",
            f"inline(arrays_zip(array({names}), array({types}), known)) AS (name, type, n_known)",
        )
        .selectExpr(
            f"'{table_name}' AS feed",
            "name AS column_name",
            "type AS data_type",
            "n_rows",
            "n_rows - n_known AS n_null",
            "double(bround(try_divide(CAST(n_rows - n_known AS decimal(19)), n_rows), 3)) AS null_frac",
        )
    )


def label_counts(games: DataFrame) -> DataFrame:
    """Count games by season and label, including null labels."""
    return games.groupBy("season", "y_home").agg(F.expr("count(*) AS n_games"))


def count_scored_games_by_season(games: DataFrame) -> DataFrame:
    return games.groupBy("season").agg(
        F.expr(f"count_if({HAS_BOTH_SCORES}) AS n_scored")
    )


def summarize_season_coverage(
    schedules: DataFrame, plays: DataFrame, split: SeasonSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Count each season's regular-season games by outcome and by availability of betting lines and play data."""
    conditions = {
        "n_games": "true",
        "n_home_wins": "home_score > away_score",
        "n_away_wins": "home_score < away_score",
        "n_ties": "home_score = away_score",
        "n_unscored": f"NOT ({HAS_BOTH_SCORES})",
        "n_with_moneylines": "home_moneyline IS NOT NULL AND away_moneyline IS NOT NULL",
        "n_with_all_lines": " AND ".join(
            f"{line} IS NOT NULL" for line in BETTING_LINE_COLUMNS
        ),
        "n_with_plays": "has_plays",
    }
    return (
        filter_season_type(schedules)
        .join(_get_games_with_plays(plays), "game_id", "left")
        .groupBy("season", split.label().alias("split"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def _get_games_with_plays(plays: DataFrame) -> DataFrame:
    return (
        plays.filter("game_id IS NOT NULL")
        .select("game_id")
        .distinct()
        .selectExpr("game_id", "true AS has_plays")
    )


def reconcile_scores(schedules: DataFrame, plays: DataFrame) -> DataFrame:
    """Compare play-by-play and schedule final scores, returning both and a ``status`` for every game in either feed."""
    status_sql = f"""CASE
        WHEN is_scheduled IS NULL THEN 'unscheduled'
        WHEN plays_home_score IS NULL OR plays_away_score IS NULL THEN 'no_play_score'
        WHEN NOT ({HAS_BOTH_SCORES}) THEN 'no_schedule_score'
        WHEN plays_home_score = home_score AND plays_away_score = away_score THEN 'agree'
        ELSE 'differ' END AS status"""
    scheduled_df = schedules.selectExpr(
        "game_id", "home_score", "away_score", "true AS is_scheduled"
    )
    return (
        get_final_scores(plays)
        .join(scheduled_df, "game_id", "full")
        .selectExpr("* EXCEPT (is_scheduled)", status_sql)
    )


def _evaluate_rules(df: DataFrame, rules: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Count checked and failed rows per rule in one pass. Each rule is a ``(scope, violation)`` SQL predicate pair."""
    counts_sql = ", ".join(
        f"struct('{name}' AS rule, count_if({scope}) AS n_checked, count_if(({scope}) AND ({violation})) AS n_failed)"
        for name, (scope, violation) in rules.items()
    )
    return df.selectExpr(f"array({counts_sql}) AS rules").selectExpr("inline(rules)")


def validate_feeds(
    schedules: DataFrame,
    plays: DataFrame,
    teams: DataFrame,
    aliases: DataFrame,
    forecasts: DataFrame,
) -> DataFrame:
    """Validate the keys, join cardinalities and values that features and models rely on, returning one row per rule."""
    team_weeks = (
        canonicalize_team_codes(
            unpivot_sides(schedules, WEEK_KEY, ["team"]), aliases, "team"
        )
        .groupBy(*TEAM_WEEK_KEY)
        .count()
    )
    listed_teams = teams.selectExpr("team_abbr AS team", "true AS is_listed").distinct()
    scheduled_teams = (
        team_weeks.select("team").distinct().join(listed_teams, "team", "left")
    )
    games = (
        schedules.groupBy("game_id")
        .count()
        .join(_get_games_with_plays(plays), "game_id", "full")
    )
    is_finite_sql = " AND ".join(
        f"abs({name}) < double('inf')"
        for name in ("home_logit", "home_points", "away_points")
    )
    checks = [
        _evaluate_rules(
            games,
            {
                "game_id_unique": ("count IS NOT NULL", "count > 1"),
                "plays_have_game": ("has_plays", "count IS NULL"),
            },
        ),
        _evaluate_rules(
            schedules.join(_get_games_with_plays(plays), "game_id", "left"),
            {
                "scores_paired": (
                    "true",
                    "(home_score IS NULL) <> (away_score IS NULL)",
                ),
                "scored_game_has_plays": (HAS_BOTH_SCORES, "has_plays IS NULL"),
            },
        ),
        _evaluate_rules(
            plays.groupBy(*PLAY_KEY).count(), {"play_key_unique": ("true", "count > 1")}
        ),
        _evaluate_rules(team_weeks, {"one_game_per_week": ("true", "count > 1")}),
        _evaluate_rules(
            scheduled_teams, {"team_listed": ("true", "is_listed IS NULL")}
        ),
        _evaluate_rules(
            forecasts, {"forecast_finite": ("true", f"({is_finite_sql}) IS NOT TRUE")}
        ),
    ]
    return union_by_name(checks).selectExpr("*", "n_failed = 0 AS passed")


def compute_measure_quantiles(plays: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the exact non-null count and approximate ``PERCENTILES`` for each season and measure."""
    fractions = ", ".join(f"{fraction}D" for fraction in PERCENTILES.values())
    stats_sql = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n_values, "
        f"percentile_approx({name}, array({fractions}), {PERCENTILE_ACCURACY}) AS found)"
        for name in measures
    )
    return (
        plays.groupBy("season")
        .agg(F.expr(f"array({stats_sql}) AS measures"))
        .selectExpr("season", "inline(measures)")
        .filter("n_values > 0")
        .selectExpr(
            "* EXCEPT (found)",
            *(f"found[{index}] AS {name}" for index, name in enumerate(PERCENTILES)),
        )
    )


def estimate_feed_cardinality(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Estimate distinct games, teams, passers and drives per season, and overall by merging the HLL sketches."""

    def build_sketch(name: str, *columns: str) -> Column:
        # Hash first to support composite keys and to count empty strings, which hll_sketch_agg would skip.
        hash_sql = f"IF({columns[-1]} IS NULL, NULL, xxhash64({', '.join(columns)}))"
        return F.expr(f"hll_sketch_agg({hash_sql}, {SKETCH_PRECISION}) AS {name}")

    play_sketches = plays.groupBy("season").agg(
        F.expr("count(*) AS n_rows"),
        build_sketch("n_games", "game_id"),
        build_sketch("n_passers", "passer_player_id"),
        build_sketch("n_drives", "game_id", "drive"),
    )
    offences = canonicalize_team_codes(
        plays.select("season", "posteam").distinct(), aliases, "posteam"
    )
    sketches = union_by_name(
        [
            play_sketches,
            offences.groupBy("season").agg(build_sketch("n_teams", "posteam")),
        ]
    )
    agg_exprs = [F.expr("coalesce(sum(n_rows), 0) AS n_rows")] + [
        F.expr(f"hll_sketch_estimate(hll_union_agg({name}, true)) AS {name}")
        for name in ("n_games", "n_teams", "n_passers", "n_drives")
    ]
    by_season = sketches.groupBy(F.expr("string(season) AS scope")).agg(*agg_exprs)
    return by_season.unionByName(sketches.agg(F.lit("all").alias("scope"), *agg_exprs))


def summarize_cold_starts(game_rows: DataFrame) -> DataFrame:
    """Return weekly counts of games with no quarterback or coach after backfill, and the median feature null rate."""
    feature_names = [
        name for group in get_feature_groups(game_rows).values() for name in group
    ]
    games = checkpoint_to_shared_dir(
        game_rows.select(
            "game_id",
            *WEEK_KEY,
            *TOKEN_COLUMNS,
            feature_array(game_rows, feature_names),
        ).selectExpr(
            "* EXCEPT (features)",
            f"({len(feature_names)} - size(array_compact(features))) / {len(feature_names)} AS missing_share",
        )
    )
    unknown_counts = (
        with_backfilled_personnel(games)
        .groupBy(*WEEK_KEY)
        .agg(
            F.expr("count(*) AS n_games"),
            F.expr(
                "count_if(home_qb_id IS NULL OR away_qb_id IS NULL) AS n_unknown_qb"
            ),
            F.expr(
                "count_if(home_coach IS NULL OR away_coach IS NULL) AS n_unknown_coach"
            ),
        )
    )
    return unknown_counts.join(
        exact_percentiles(
            games, WEEK_KEY, "missing_share", {"median_missing_share": 0.5}
        ).drop("n"),
        WEEK_KEY,
    )
