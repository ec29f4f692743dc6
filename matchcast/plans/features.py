"""Jobs that write the feature tables. Each overwrites its previous output and returns the stored table."""

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchcast.config import REGULAR_SEASON, SEASONS
from matchcast.features import (
    compact,
    games,
    injuries,
    passers,
    play_totals,
    pregame,
    schedule,
    team_weeks,
    vocabulary,
)
from matchcast.features.game_rows import build_game_rows
from matchcast.features.matchups import (
    COMPOSITES,
    MATCHUPS,
    get_required_team_columns,
    with_matchups,
)
from matchcast.features.team_features import pregame_team_features, team_week_features
from matchcast.features.teams import canonicalize_game_teams
from matchcast.operators import one_hot
from matchcast.operators.checks import (
    DataCheckRule,
    write_with_checks,
    require_matching_row,
    require_unique,
)
from matchcast.operators.ordering import column_percentile
from matchcast.operators.packing import prune_packed_columns, unpack_columns
from matchcast.runtime import checkpoint_to_shared_dir, run_concurrently, written
from matchcast.sources.feeds import Feeds, report_missing_seasons
from matchcast.sources.layout import Layout
from matchcast.sources.seasons import co_partitioned
from matchcast.sources.tables import read_first_existing, read_table, write_table

GAME_TABLE_INPUTS = (
    "home_score",
    "away_score",
    "home_qb_id",
    "away_qb_id",
    "home_coach",
    "away_coach",
    "weekday",
    "gametime",
    "roof",
    "surface",
    "temp",
    "wind",
)
PREGAME_INPUTS = ("weekly_measures", "win_rates", "passer_weeks", "rest_travel")
GAME_RULES = (DataCheckRule("y_home NOT BETWEEN 0 AND 1", "labels lie outside 0 to 1"),)

# Writes a DataFrame to a path and returns the stored table: ``write_table`` or a ``SeasonWriter``.
Writer = Callable[[DataFrame, str], DataFrame]


def read_regular_season(feeds: Feeds) -> DataFrame:
    """Read all regular-season games, including ties, with canonical team codes."""
    return canonicalize_game_teams(
        games.filter_season_type(feeds["schedules"]), feeds["team_aliases"]
    )


def read_injury_reports(feeds: Feeds) -> DataFrame:
    """Read injury reports with canonical team codes. Empty if the feed is unavailable or lacks its key columns."""
    return injuries.team_reports(feeds.read_or_empty("injuries"), feeds["team_aliases"])


def passer_weeks(feeds: Feeds) -> DataFrame:
    return passers.passer_weeks(feeds["plays"], feeds["team_aliases"])


def weekly_measures(feeds: Feeds) -> DataFrame:
    return team_weeks.weekly_measures(feeds["plays"], feeds["team_aliases"])


def win_rates(feeds: Feeds) -> DataFrame:
    return schedule.win_rates(read_regular_season(feeds))


def labelled_games(
    feeds: Feeds, season_type: str | None = REGULAR_SEASON, tie_mode: str = "drop"
) -> DataFrame:
    """Return the labelled games before encoding. Plays are read only if a schedule score column is all null."""
    schedules_df = feeds.read("schedules", required=GAME_TABLE_INPUTS)
    if games.has_empty_score_column(schedules_df):
        schedules_df = games.fill_scores_from_plays(
            schedules_df, feeds.read_or_empty("plays")
        )
    return games.build_labelled_games(
        schedules_df, feeds["team_aliases"], season_type, tie_mode
    )


def write_vocabularies(labelled_df: DataFrame, path: str) -> DataFrame:
    """Assign integer IDs to the games' teams, quarterbacks and coaches, and save the mappings as JSON."""
    vocabulary.save_vocabularies(vocabulary.build_vocabularies(labelled_df), path)
    return vocabulary.load_vocabularies(labelled_df.sparkSession, path)


def write_games_core(
    feeds: Feeds,
    path: str,
    vocabulary_path: str,
    season_type: str | None = REGULAR_SEASON,
    tie_mode: str = "drop",
    max_venue_columns: int = one_hot.MAX_ONE_HOT_COLUMNS,
    write: Writer = write_table,
) -> DataFrame:
    """Write the labelled game table with encoded IDs, imputed weather and one-hot roof and surface columns.

    Categories are never dropped: exceeding ``max_venue_columns`` raises an error.
    """
    labelled_df = write_with_checks(
        labelled_games(feeds, season_type, tie_mode), GAME_RULES
    )
    _, vocabularies_df, medians, venue_features = run_concurrently(
        feeds.spark,
        lambda: require_unique(labelled_df, ["game_id"], "the schedule"),
        lambda: vocabulary.build_vocabularies(labelled_df),
        lambda: column_percentile(labelled_df, games.MEDIAN_IMPUTED_COLUMNS, 0.5),
        lambda: one_hot.collect_one_hot_features(
            labelled_df, games.VENUE_COLUMNS, max_venue_columns
        ),
    )
    vocabulary.save_vocabularies(vocabularies_df, vocabulary_path)
    saved_vocabularies_df = vocabulary.load_vocabularies(feeds.spark, vocabulary_path)
    encoded_df = vocabulary.encode_games(
        labelled_df.fillna(medians), saved_vocabularies_df
    )
    return write(
        one_hot.with_one_hot_columns(encoded_df, games.VENUE_COLUMNS, venue_features),
        path,
    )


def write_team_week_features(feeds: Feeds, path: str) -> DataFrame:
    """Write all 380 play and win-rate features for every played team-week as unpacked columns."""
    measures_df, win_rates_df = run_concurrently(
        feeds.spark,
        lambda: checkpoint_to_shared_dir(weekly_measures(feeds)),
        lambda: checkpoint_to_shared_dir(win_rates(feeds)),
    )
    return write_table(
        unpack_columns(team_week_features(measures_df, win_rates_df)), path
    )


def write_compact_features(
    feeds: Feeds, path: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Write the compact features from the plays of ``seasons``, which defaults to all seasons in ``feeds``."""
    selected_feeds = feeds if seasons is None else replace(feeds, seasons=seasons)
    plays_df = selected_feeds.read(
        "plays", required=("season_type", *compact.PLAY_COLUMNS)
    )
    return write_table(
        compact.build_compact_features(plays_df, feeds["team_aliases"]), path
    )


def write_injury_counts(
    feeds: Feeds, path: str, write: Writer = write_table
) -> DataFrame:
    """Write absence counts per team-week and unit (all 0 without a status column) and report missing seasons."""
    counts_df = write(injuries.absences_by_unit(read_injury_reports(feeds)), path)
    report_missing_seasons(counts_df, "injuries", feeds.seasons or SEASONS)
    return counts_df


def write_rest_travel(
    feeds: Feeds, path: str, write: Writer = write_table
) -> DataFrame:
    """Write rest and travel per team-week. Dates use ``gameday``, falling back to ``game_date``, then ``start_time``."""
    return write(
        schedule.rest_and_travel(read_regular_season(feeds), feeds["teams"]), path
    )


def write_qb_form(
    feeds: Feeds, path: str, weeks: DataFrame | None = None, write: Writer = write_table
) -> DataFrame:
    """Write each team-week's starting quarterback and form. Precomputed passer ``weeks`` avoid a scan of the plays."""
    return write(
        passers.starter_form(passer_weeks(feeds) if weeks is None else weeks), path
    )


def write_qb_flags(
    feeds: Feeds, path: str, weeks: DataFrame | None = None, write: Writer = write_table
) -> DataFrame:
    """Write starter-change and quarterback-absence flags per team-week. Without injury reports, none are flagged absent."""
    absent_qbs_df = injuries.quarterbacks_out(read_injury_reports(feeds))
    return write(
        passers.starter_flags(
            passer_weeks(feeds) if weeks is None else weeks, absent_qbs_df
        ),
        path,
    )


def write_game_rows(
    spark: SparkSession,
    games_core: str | Sequence[str],
    team_features: str,
    injury_counts: str,
    rest_travel: str,
    qb_form: str,
    qb_flags: str,
    path: str,
    teams: DataFrame | None = None,
    strict: bool = False,
    lines: DataFrame | None = None,
    seasons: Collection[int] | None = None,
    write: Writer = write_table,
) -> DataFrame:
    """Join six stored tables and any betting ``lines`` into the wide game table, optionally filtered to ``seasons``.

    If ``games_core`` lists several paths, the first that exists is used. Team-week tables bucketed by a ``SeasonWriter``
    are joined without a shuffle. Others are first deduplicated to one row per team-week, and shuffled if large.
    """

    def read_games() -> DataFrame:
        df = read_first_existing(
            spark, [games_core] if isinstance(games_core, str) else games_core
        )
        require_matching_row(
            df,
            "home_score IS NOT NULL OR away_score IS NOT NULL",
            "no game in the game table has a score",
        )
        df = df if seasons is None else df.filter(df.season.isin(*seasons))
        return df if lines is None else games.with_lines(df, lines)

    def read_team_table(table_path: str) -> tuple[DataFrame, bool]:
        if (layout := Layout.find(spark, table_path)) and layout.buckets:
            return (
                stack.enter_context(co_partitioned(spark, table_path, layout, seasons)),
                False,
            )
        return read_table(spark, table_path), True

    with ExitStack() as stack:
        paths = (team_features, injury_counts, rest_travel, qb_form, qb_flags)
        games_df, *read_results = run_concurrently(
            spark,
            read_games,
            *(partial(read_team_table, table_path) for table_path in paths),
        )
        team_dfs, may_have_duplicates = zip(*read_results, strict=True)
        return write(
            build_game_rows(
                games_df, *team_dfs, teams, strict, any(may_have_duplicates)
            ),
            path,
        )


def pregame_rows(
    feeds: Feeds,
    full: bool = False,
    precomputed: Mapping[str, DataFrame] | None = None,
    max_venue_columns: int = one_hot.MAX_ONE_HOT_COLUMNS,
    needed: Collection[str] | None = None,
) -> DataFrame:
    """Build game rows from pre-game data only: the win model's features or, with ``full``, all features, packed.

    ``precomputed`` holds the ``PREGAME_INPUTS`` by name; if omitted, they are computed from the feeds. Callers that use
    only some of the full features can list them in ``needed`` to prune the other packed values before the joins.
    """
    teams_df = feeds["teams"]
    aliases_df = feeds["team_aliases"]
    regular_season_df = read_regular_season(feeds)

    def get_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return precomputed[name] if precomputed else checkpoint_to_shared_dir(compute())

    def get_play_aggregates() -> list[DataFrame]:
        """Return team and passer aggregates. All features use one wide scan; two narrow ones are cheaper for the win model."""
        if precomputed:
            return [precomputed["weekly_measures"], precomputed["passer_weeks"]]
        source_df = (
            written(play_totals.play_totals(feeds["plays"]), small_tasks=True)
            if full
            else feeds["plays"]
        )
        compute_efficiency = partial(
            team_weeks.weekly_rates, measures=pregame.EFFICIENCY_RATES
        )
        jobs = (
            (play_totals.weekly_measures, play_totals.passer_weeks)
            if full
            else (compute_efficiency, passers.passer_weeks)
        )
        return run_concurrently(
            feeds.spark,
            *(
                lambda job=job: checkpoint_to_shared_dir(job(source_df, aliases_df))
                for job in jobs
            ),
        )

    (
        (measures_df, passer_weeks_df),
        win_rates_df,
        rest_travel_df,
        absences_df,
        games_df,
    ) = run_concurrently(
        feeds.spark,
        get_play_aggregates,
        lambda: get_or_compute(
            "win_rates", partial(schedule.win_rates, regular_season_df)
        ),
        lambda: get_or_compute(
            "rest_travel",
            partial(schedule.rest_and_travel, regular_season_df, teams_df),
        ),
        lambda: checkpoint_to_shared_dir(
            pregame.count_pregame_absences(
                read_injury_reports(feeds), regular_season_df
            )
        ),
        lambda: checkpoint_to_shared_dir(
            schedule.with_backfilled_personnel(labelled_games(feeds))
        ),
    )
    team_form_df, starter_form_df = run_concurrently(
        feeds.spark,
        lambda: (
            pregame_team_features(measures_df, win_rates_df)
            if full
            else checkpoint_to_shared_dir(
                pregame.compute_efficiency_form(measures_df, win_rates_df)
            )
        ),
        lambda: checkpoint_to_shared_dir(
            pregame.compute_listed_starter_form(games_df, passer_weeks_df)
        ),
    )
    if full and needed is not None:
        required_team_columns = {
            name.partition("_")[2] for name in needed
        } | get_required_team_columns([*MATCHUPS, *COMPOSITES])
        team_form_df = prune_packed_columns(team_form_df, required_team_columns)
    if full:
        venue_features = one_hot.collect_one_hot_features(
            games_df, games.VENUE_COLUMNS, max_venue_columns
        )
        games_df = one_hot.with_one_hot_columns(
            games_df, games.VENUE_COLUMNS, venue_features
        )
    pregame_df = pregame.build_pregame_rows(
        games_df, team_form_df, absences_df, rest_travel_df, starter_form_df, teams_df
    )
    return with_matchups(pregame_df) if full else pregame_df
