"""Streaming jobs that consume odds snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchcast.config import PERIOD_COL
from matchcast.features.games import BETTING_LINE_COLUMNS
from matchcast.features.teams import with_name_keys
from matchcast.functions.dates import MICROS_PER_DAY, iso_date, to_utc_date
from matchcast.market.blend import Blend, with_served_blend
from matchcast.market.lines import TEAM_JOIN_KEYS, PADDING_DAYS
from matchcast.market.odds import SNAPSHOT_ORDER, current_lines, flatten_snapshots
from matchcast.market.overlays import EXPORT_THRESHOLDS, OverlayThresholds
from matchcast.models.picks import served_probability
from matchcast.runtime import cached, written
from matchcast.streaming.sink import (
    Sink,
    cluster_by_period,
    refresh_summary,
    with_first_seen_period,
)

FETCH_WEEK_EXPR = f"unix_micros(fetched_at) div {7 * MICROS_PER_DAY}"


def maintain_latest_odds(snapshots: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the ``lines`` table: each event's snapshot count and the lines from its latest snapshot only."""
    arrivals_table = sink.table("arrivals")
    lines_table = sink.table("lines")
    period_index = sink.table("events", None)

    def aggregate_lines(arrivals_df: DataFrame) -> DataFrame:
        return cluster_by_period(current_lines(arrivals_df, [PERIOD_COL]), "event_id")

    def process_batch(batch_df: DataFrame) -> None:
        with (
            cached(batch_df.distinct()) as deduplicated_df,
            cached(
                with_first_seen_period(
                    deduplicated_df, period_index, "event_id", FETCH_WEEK_EXPR
                )
            ) as snapshots_df,
        ):
            arrivals_table.insert_missing(
                cluster_by_period(snapshots_df, "snapshot_id"), ["snapshot_id"]
            )
            refresh_summary(
                lines_table, arrivals_table, snapshots_df, ["event_id"], aggregate_lines
            )

    return sink.start(
        flatten_snapshots(snapshots).select(
            "event_id", *SNAPSHOT_ORDER, *BETTING_LINE_COLUMNS
        ),
        process_batch,
    )


def emit_edge_alerts(
    snapshots: DataFrame,
    games: DataFrame,
    teams: DataFrame,
    blend: Blend,
    sink: Sink,
    thresholds: OverlayThresholds = EXPORT_THRESHOLDS,
) -> StreamingQuery:
    """Append each pre-game snapshot that qualifies a game as an overlay to the ``alerts`` table, exactly once.

    ``games`` must have canonical team codes and a calibrated ``model_logit``. A snapshot matches games that have
    the same home and away team names and a game date within two days of its kickoff.
    """
    alerts_table = sink.table("alerts", "season")
    # Explode each game into its five candidate kickoff dates so the date can be part of the join key.
    game_date = iso_date("gameday")
    game_lookup_df = written(
        with_name_keys(games, teams).select(
            "game_id",
            "season",
            *TEAM_JOIN_KEYS,
            served_probability().alias("p_home_model"),
            F.explode(
                F.sequence(game_date - PADDING_DAYS, game_date + PADDING_DAYS)
            ).alias("kickoff_day"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        matched_df = (
            batch_df.distinct()
            .filter("fetched_at < commence_at")
            .join(game_lookup_df, [*TEAM_JOIN_KEYS, "kickoff_day"])
        )
        alerts_df = thresholds.keep(with_served_blend(matched_df, blend), "p_final")
        columns = [
            "snapshot_id",
            "game_id",
            "season",
            "fetched_at",
            "p_market_cal",
            "p_final",
            "edge",
        ]
        alerts_table.insert_missing(
            alerts_df.select(columns), ["snapshot_id", "game_id"]
        )

    return sink.start(
        flatten_snapshots(snapshots).withColumn(
            "kickoff_day", to_utc_date("commence_at")
        ),
        process_batch,
    )
