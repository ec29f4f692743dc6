"""Jobs that update stored tables in place.

The tables are ``VersionedTable``s, so an interrupted job leaves the previous version readable, and every job is
idempotent. Read them with ``read_table``. Plain Parquet directories are rejected because external readers would
keep reading the stale files; use ``store_games`` to create a versioned copy.
"""

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.config import GAME_WEEK_SQL, PERIOD_COL, TEAM_WEEK_KEY, WEEK_KEY
from matchcast.evaluation.audits import label_counts
from matchcast.features.compact import compute_weekly_epa, with_rolling_epa
from matchcast.features.games import BETTING_LINE_COLUMNS, with_outcomes
from matchcast.features.plays import (
    PLAY_KEY,
    play_block_expr,
    distinct_plays,
    split_duplicate_candidates,
)
from matchcast.features.teams import canonicalize_team_codes
from matchcast.market.lines import (
    SpreadSignConventions,
    fill_missing_lines,
    with_matched_event,
)
from matchcast.operators.checks import require_unique
from matchcast.operators.columns import non_key_columns, quoted, struct_sql
from matchcast.operators.lookups import key_hash, split_by_key_hashes
from matchcast.operators.ranking import latest_per_key
from matchcast.runtime import (
    cluster_for_write,
    with_small_splits,
    is_clustered,
    log_report,
    scratch,
    written,
)
from matchcast.sources import files
from matchcast.sources.feeds import Feeds
from matchcast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

PULL_ORDER = ["pulled_at", "update_id"]
FORM_PLAY_COLUMNS = [*PLAY_KEY, *WEEK_KEY, "posteam", "season_type", "epa"]
_NULL_UPDATE_COLUMNS = ("bigint(NULL) AS update_id", "timestamp(NULL) AS pulled_at")


def store_games(games: DataFrame, path: str) -> None:
    """Create a versioned game table that can be updated in place. ``path`` must not contain unversioned files."""
    spark = games.sparkSession
    if any(not name.startswith(("_", ".")) for name in files.list_names(spark, path)):
        raise FileExistsError(
            f"{path} holds plain files, which other readers would keep seeing; choose a new path"
        )
    VersionedTable(spark, path).overwrite(games)


def _open_game_table(spark: SparkSession, path: str) -> VersionedTable:
    table = VersionedTable(spark, path)
    if not table.exists():
        raise FileNotFoundError(
            f"no versioned table at {path}; make one with store_games"
        )
    return table


def repair_labels(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite a game table so that a game has a label, margin and total if and only if it has both scores."""
    table = _open_game_table(spark, path)
    table.overwrite(with_outcomes(table.read()))
    log_report(log, "labels by season", label_counts(table.read()))
    return table.read()


def merge_market_lines(
    feeds: Feeds,
    path: str,
    today: dt.date,
    signs: SpreadSignConventions = SpreadSignConventions(),
) -> DataFrame:
    """Fill betting lines for the games at ``path``, preferring stored lines, then the schedule, then the odds service.

    ``n_filled`` counts a game's lines filled from the odds service across all runs. ``event_id`` is the last event
    that supplied a line, or else the first one matched. A run without an odds feed therefore preserves existing values.
    """
    table = _open_game_table(feeds.spark, path)
    stored_df = table.read()
    column_defaults = {
        "event_id": "string(NULL)",
        **dict.fromkeys(BETTING_LINE_COLUMNS, "double(NULL)"),
        "n_filled": "0",
    }
    stored_df = stored_df.selectExpr(
        "*",
        *(
            f"{sql} AS {name}"
            for name, sql in column_defaults.items()
            if name not in stored_df.columns
        ),
    )

    snapshots_df = feeds.read_or_empty("odds_events")
    matched_df = with_matched_event(
        feeds["schedules"],
        snapshots_df,
        feeds["teams"],
        feeds["team_aliases"],
        today,
        signs,
    )
    candidate_lines_df = matched_df.selectExpr(
        "game_id", "event", f"{struct_sql(BETTING_LINE_COLUMNS)} AS listed"
    )
    coalesced_lines = {
        line: F.coalesce(line, f"listed.{line}") for line in BETTING_LINE_COLUMNS
    }
    joined_df = stored_df.join(candidate_lines_df, "game_id", "left").withColumns(
        coalesced_lines
    )
    filled_df = fill_missing_lines(
        joined_df.withColumnsRenamed(
            {"event_id": "earlier_event", "n_filled": "filled_earlier"}
        )
    )
    audit_columns = {
        "event_id": F.expr(
            "IF(n_filled > 0, event_id, coalesce(earlier_event, event_id))"
        ),
        "n_filled": F.expr("filled_earlier + n_filled"),
    }
    table.overwrite(
        filled_df.withColumns(audit_columns).selectExpr(*map(quoted, stored_df.columns))
    )

    null_count_exprs = (
        "count_if(spread_line IS NULL) AS spreads",
        "count_if(total_line IS NULL) AS totals",
    )
    null_counts_df = stored_df.selectExpr("'before' AS merge", *null_count_exprs).union(
        table.read().selectExpr("'after'", *null_count_exprs)
    )
    log_report(log, "missing lines", null_counts_df)
    return table.read()


def _weeks_of_games(spark: SparkSession, path: str) -> VersionedTable:
    """Return the partition index of a week-partitioned table: one row per game and week that has ever held its rows.

    The index is append-only and always written before the table, so it stays complete even if a job is interrupted.
    """
    return VersionedTable(spark, f"{path}/_weeks_of_games")


def _register_initial_partitions(rows: DataFrame, path: str) -> DataFrame:
    """Record an initial load's weeks in the partition index and return its rows with the partition column added."""
    with_period_df = rows.withColumn(PERIOD_COL, F.expr(GAME_WEEK_SQL))
    _weeks_of_games(rows.sparkSession, path).append(
        with_period_df.select("game_id", PERIOD_COL).distinct()
    )
    return with_period_df


def _cluster_games_by_week(games: DataFrame) -> DataFrame:
    return cluster_for_write(games, [PERIOD_COL], "game_id")


def store_schedules(schedules: DataFrame, path: str) -> None:
    """Create the schedule table, partitioned by season and week. ``first_load`` holds lines that updates never overwrite."""
    games_df = _register_initial_partitions(schedules, path).selectExpr(
        "*", *_NULL_UPDATE_COLUMNS, f"{struct_sql(BETTING_LINE_COLUMNS)} AS first_load"
    )
    VersionedTable(schedules.sparkSession, path, partition_by=PERIOD_COL).overwrite(
        _cluster_games_by_week(games_df)
    )


def merge_schedule_updates(updates_df: DataFrame, path: str) -> DataFrame:
    """Upsert each game's latest update, replacing the whole row except for betting lines from the initial load.

    Only the week partitions of updated games are read, and only those with inserted, updated or moved rows are rewritten.
    """
    table = VersionedTable(updates_df.sparkSession, path)
    with scratch(table.spark, "schedule_merge"):
        upsert = _upsert_by_week(table, updates_df, ["game_id"])
        preserved_lines = {
            line: F.coalesce(f"first_load.{line}", line)
            for line in BETTING_LINE_COLUMNS
        }
        replace(upsert, changes=upsert.changes.withColumns(preserved_lines)).commit(
            _cluster_games_by_week
        )
    return table.read().drop(PERIOD_COL)


def _cluster_plays_by_week(plays: DataFrame) -> DataFrame:
    return cluster_for_write(
        plays.selectExpr("*", play_block_expr()),
        [PERIOD_COL],
        "game_id",
        F.col("play_block"),
    ).drop("play_block")


def store_plays(plays: DataFrame, path: str) -> None:
    """Create the deduplicated plays table, partitioned by season and week. ``first_load`` flags the initial rows.

    Plays without duplicates are shuffled only if the feed is so poorly clustered by week that it would yield tiny files.
    """
    with_period_df = with_small_splits(_register_initial_partitions(plays, path))
    with scratch(plays.sparkSession, "play_load"):
        duplicate_candidates_df, unique_df = split_duplicate_candidates(with_period_df)
        unique_df = (
            unique_df
            if is_clustered(with_period_df, [PERIOD_COL])
            else _cluster_plays_by_week(unique_df)
        )
        deduplicated_df = _cluster_plays_by_week(
            distinct_plays(duplicate_candidates_df).drop("play_block")
        ).unionByName(unique_df)
        table = VersionedTable(plays.sparkSession, path, partition_by=PERIOD_COL)
        table.overwrite(
            deduplicated_df.selectExpr("*", *_NULL_UPDATE_COLUMNS, "true AS first_load")
        )


def merge_play_updates(updates_df: DataFrame, path: str) -> DataFrame:
    """Upsert each play's latest update, replacing the whole row.

    Only the week partitions of updated games are read, and only those that change are rewritten.
    """
    table = VersionedTable(updates_df.sparkSession, path)
    with scratch(table.spark, "play_merge"):
        _upsert_by_week(table, updates_df, PLAY_KEY).commit(_cluster_plays_by_week)
    return table.read().drop(PERIOD_COL)


def _upsert_by_week(
    table: VersionedTable, updates_df: DataFrame, keys: list[str]
) -> "_Upsert":
    """Prepare an upsert. An update may move a row to another week, so keys are looked up in all of the game's partitions."""
    partition_index = _weeks_of_games(table.spark, table.path)
    partitions = table.partitions_of(
        partition_index.read().join(updates_df, "game_id", "left_semi")
    )
    stored_df = table.read(partitions)
    aligned_updates_df = updates_df.withColumn(
        PERIOD_COL, F.expr(GAME_WEEK_SQL)
    ).select(non_key_columns(stored_df, ["first_load"]))
    upsert = _Upsert.of(table, _changes(stored_df, aligned_updates_df, keys), keys)
    new_index_entries_df = upsert.changes.filter(
        f"{PERIOD_COL} IS DISTINCT FROM old.{PERIOD_COL}"
    ).select("game_id", PERIOD_COL)
    if not new_index_entries_df.isEmpty():
        partition_index.append(new_index_entries_df.distinct())
    return upsert


def _changes(rows: DataFrame, updates_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return updates newer than the stored rows, with each stored row's ``first_load`` and its week and team as ``old``.

    Stored rows keep their ``PULL_ORDER`` values, so stale and replayed updates are dropped regardless of batching.
    """
    old_value_columns = [
        name for name in (*WEEK_KEY, PERIOD_COL, "posteam") if name in rows.columns
    ]
    stored_df = rows.join(updates_df.select(*keys), keys, "left_semi").selectExpr(
        *keys,
        "first_load",
        f"{struct_sql(old_value_columns)} AS old",
        f"{struct_sql(PULL_ORDER)} AS stored_pull",
    )
    candidates_df = latest_per_key(updates_df, keys, PULL_ORDER).join(
        stored_df, keys, "left"
    )
    return written(
        candidates_df.filter(
            f"({struct_sql(PULL_ORDER)} <= stored_pull) IS NOT TRUE"
        ).drop("stored_pull")
    )


@dataclass(frozen=True)
class _Upsert:
    """A pending upsert: the output of ``_changes`` and the old and new partitions of the changed rows."""

    table: VersionedTable
    changes: DataFrame
    keys: list[str]
    partitions: Sequence[str]

    @classmethod
    def of(
        cls, table: VersionedTable, changes: DataFrame, keys: list[str]
    ) -> "_Upsert":
        partition_col = table.partition_by
        affected_partitions_df = changes.selectExpr(
            f"explode(array_compact(array({partition_col}, old.{partition_col}))) AS {partition_col}"
        )
        return cls(table, changes, keys, table.partitions_of(affected_partitions_df))

    def merged(self) -> DataFrame:
        """Return the affected partitions with the changes applied."""
        return self._applied_to(self.table.read(self.partitions))

    def commit(self, cluster_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the affected partitions. Unchanged games skip the shuffle unless their files are small enough to compact."""
        if not self.partitions:
            return
        stored_df = with_small_splits(self.table.read(self.partitions))
        if is_clustered(stored_df, [self.table.partition_by]):
            game_hashes_df = self.changes.select(key_hash(["game_id"])).distinct()
            affected_df, unaffected_df = split_by_key_hashes(
                stored_df, ["game_id"], game_hashes_df
            )
            merged_df = cluster_fn(self._applied_to(affected_df)).unionByName(
                unaffected_df
            )
        else:
            merged_df = cluster_fn(self.merged())
        self.table.replace_partitions(
            merged_df,
            self.partitions,
            lambda rows: require_unique(rows, self.keys, self.table.path),
        )

    def _applied_to(self, stored_df: DataFrame) -> DataFrame:
        unchanged_df = stored_df.join(
            self.changes.select(self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(self.changes.drop("old"))


def store_team_form(plays: DataFrame, aliases_df: DataFrame, path: str) -> None:
    """Create the team form table: each offence's weekly EPA and its rolling EPA over prior weeks."""
    VersionedTable(plays.sparkSession, path, partition_by="season").overwrite(
        with_rolling_epa(compute_weekly_epa(plays, aliases_df))
    )


def refresh_team_form(
    updates_df: DataFrame, aliases_df: DataFrame, plays_path: str, path: str
) -> DataFrame:
    """Merge a batch of corrections into the ``store_plays`` table and incrementally refresh the derived form table.

    Only the old and new team-weeks of changed plays are re-aggregated. Rolling form is then recomputed for those
    teams from the stored weekly values, and seasons before the earliest change are not rewritten. The plays are
    committed last, so after an interruption the batch still counts as new and is reapplied on retry.
    """
    plays_table = VersionedTable(updates_df.sparkSession, plays_path)
    form_table = VersionedTable(updates_df.sparkSession, path)
    with scratch(form_table.spark, "form_refresh"):
        upsert = _upsert_by_week(plays_table, updates_df, PLAY_KEY)
        if upsert.partitions:
            _recompute_rolling_form(form_table, upsert, aliases_df)
            upsert.commit(_cluster_plays_by_week)
    return form_table.read()


def _recompute_rolling_form(
    form_table: VersionedTable, upsert: _Upsert, aliases_df: DataFrame
) -> None:
    changes_df = upsert.changes

    def with_canonical_team(rows: DataFrame) -> DataFrame:
        return canonicalize_team_codes(
            rows.selectExpr(*FORM_PLAY_COLUMNS, "posteam AS team"), aliases_df, "team"
        )

    old_values_df = changes_df.filter("old IS NOT NULL").withColumns(
        {name: F.col("old")[name] for name in (*WEEK_KEY, "posteam")}
    )
    affected_keys_df = written(
        with_canonical_team(changes_df.union(old_values_df))
        .select(*TEAM_WEEK_KEY)
        .distinct()
    )
    recomputed_df = compute_weekly_epa(
        with_canonical_team(upsert.merged()).join(
            affected_keys_df, TEAM_WEEK_KEY, "left_semi"
        ),
        aliases_df,
    )

    (first_season,), affected_teams_df = (
        changes_df.selectExpr("min(least(season, old.season))").first(),
        affected_keys_df.select("team").distinct(),
    )
    unchanged_weeks_df = (
        form_table.read()
        .join(affected_teams_df, "team", "left_semi")
        .join(affected_keys_df, TEAM_WEEK_KEY, "left_anti")
    )
    rolling_form_df = with_rolling_epa(
        recomputed_df.unionByName(unchanged_weeks_df.select(recomputed_df.columns))
    ).filter(f"season >= {first_season}")
    seasons_to_rewrite = [
        season for season in form_table.folders if int(season) >= first_season
    ]
    form_table.replace_partitions(
        rolling_form_df.unionByName(
            form_table.read(seasons_to_rewrite).join(
                affected_teams_df, "team", "left_anti"
            )
        ),
        seasons_to_rewrite,
    )
