"""Store play corrections separately from the feed and apply them incrementally to the stored totals.

The feed itself is never copied or rewritten. Corrections are merged into the plays at read time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.config import MAX_WEEKS, WEEK_KEY
from matchcast.features.play_totals import Conventions, play_totals
from matchcast.features.plays import PLAY_KEY
from matchcast.operators.columns import struct_sql
from matchcast.operators.lookups import key_hash, split_by_key_hashes
from matchcast.operators.ranking import latest_per_key
from matchcast.plans.maintenance import PULL_ORDER
from matchcast.runtime import collect_bounded, run_concurrently, written
from matchcast.sources.feeds import Feeds
from matchcast.sources.seasons import SeasonChanges, SeasonWriter
from matchcast.sources.tables import read_table
from matchcast.sources.versioned import VersionedTable


class PlayCorrections:
    """A change log of play updates in numbered batches, read from the snapshot current at construction."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, partition_by="batch")

    @property
    def last_batch(self) -> int:
        return max(map(int, self._table.folders), default=0)

    def add(self, updates_df: DataFrame) -> None:
        """Append each play's latest update as a new batch, skipping stale and replayed updates."""
        new_updates_df = latest_per_key(updates_df, PLAY_KEY, PULL_ORDER)
        if self.last_batch:
            stored_versions_df = (
                self._table.read()
                .groupBy(*PLAY_KEY)
                .agg(F.expr(f"max({struct_sql(PULL_ORDER)}) AS latest"))
            )
            is_newer = f"({struct_sql(PULL_ORDER)} <= latest) IS NOT TRUE"
            new_updates_df = (
                new_updates_df.join(stored_versions_df, PLAY_KEY, "left")
                .filter(is_newer)
                .drop("latest")
            )
        self._table.append(
            new_updates_df.withColumn("batch", F.lit(self.last_batch + 1))
        )

    def since(self, batch: int) -> DataFrame:
        return self._table.read(
            [name for name in self._table.folders if int(name) > batch]
        )

    def applied_to(self, feeds: Feeds) -> Feeds:
        return (
            feeds.with_rows("plays", self.laid_over(feeds["plays"]))
            if self.last_batch
            else feeds
        )

    def laid_over(
        self, plays_df: DataFrame, games_df: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the corrections into ``plays_df``, replacing whole rows. Filter to ``games_df`` if given."""
        updates_df = self._table.read()
        if games_df is not None:
            plays_df, updates_df = (
                df.join(games_df, "game_id", "left_semi")
                for df in (plays_df, updates_df)
            )
        unchanged_df = plays_df.join(updates_df.select(PLAY_KEY), PLAY_KEY, "left_anti")
        return unchanged_df.unionByName(
            latest_per_key(updates_df, PLAY_KEY, PULL_ORDER).select(plays_df.columns)
        )


def update_play_totals(
    feeds: Feeds,
    corrections: PlayCorrections,
    applied_batch: int,
    previous_path: str,
    path: str,
) -> DataFrame:
    """Apply the batches after ``applied_batch`` to the ``play_totals`` at ``previous_path`` and write to ``path``.

    The stored totals identify the weeks in which the corrected games have plays. Only those weeks of the raw
    feed are read, only those games are re-aggregated, and only their seasons are written. A correction that
    changes the feed's ``Conventions`` changes the meaning of every season's totals, so all are treated as changed.
    """
    spark = feeds.spark
    new_updates_df = corrections.since(applied_batch)
    stored_totals_df = read_table(spark, previous_path)
    affected_games_df = written(new_updates_df.select("game_id").distinct())
    affected_weeks_df = (
        stored_totals_df.join(affected_games_df, "game_id", "left_semi")
        .select(WEEK_KEY)
        .union(new_updates_df.select(WEEK_KEY))
    )
    weeks_by_season = dict(
        collect_bounded(
            affected_weeks_df.groupBy("season").agg(F.collect_set("week")),
            MAX_WEEKS,
            "seasons",
        )
    )
    week_filter = F.lit(False)
    for season, weeks in weeks_by_season.items():
        week_filter |= (F.col("season") == season) & F.col("week").isin(weeks)

    affected_plays_df, _ = split_by_key_hashes(
        feeds["plays"].filter(week_filter),
        ["game_id"],
        affected_games_df.select(key_hash(["game_id"])),
    )
    corrected_feeds = feeds.with_rows(
        "plays", corrections.laid_over(affected_plays_df, affected_games_df)
    )
    recomputed_df = written(play_totals(written(corrected_feeds["plays"])))
    totals_df = stored_totals_df.join(
        affected_games_df, "game_id", "left_anti"
    ).unionByName(recomputed_df)
    old_conventions, new_conventions = run_concurrently(
        spark,
        lambda: Conventions.of(stored_totals_df),
        lambda: Conventions.of(totals_df),
    )
    return SeasonWriter(
        change=(
            SeasonChanges(previous_path, weeks_by_season.keys())
            if old_conventions == new_conventions
            else None
        )
    )(totals_df, path)
