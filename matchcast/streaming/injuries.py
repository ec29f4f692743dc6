"""Streaming job for incoming injury reports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchcast.config import TEAM_WEEK_KEY
from matchcast.features.injuries import injury_board, latest_reports, team_reports
from matchcast.runtime import cached
from matchcast.streaming.sink import Sink, by_week, refresh_summary


def keep_injury_board(
    injuries: DataFrame, aliases: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain the ``board`` table: per team-week, the players listed and those absent as of their latest report.

    A newer report can clear a player; a late-arriving older report has no effect.
    """
    players_table = sink.table("players")
    board_table = sink.table("board")

    def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
        return by_week(latest_reports(reports_df).drop("n_reports"), "gsis_id")

    def process_batch(batch_df: DataFrame) -> None:
        with cached(deduplicate_reports(batch_df)) as reports_df:
            players_table.merge(
                reports_df,
                lambda stored_df: deduplicate_reports(
                    stored_df.unionByName(reports_df)
                ),
            )
            refresh_summary(
                board_table,
                players_table,
                reports_df,
                TEAM_WEEK_KEY,
                lambda latest_df: by_week(injury_board(latest_df), "team"),
            )

    return sink.start(
        team_reports(injuries, aliases).drop("player_name"), process_batch
    )
