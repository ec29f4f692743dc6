"""Match scheduled games to events from the odds service, which shares no id with the schedule.

Search windows start and end at midnight UTC, so time is bucketed into slots: one for each midnight and one for
the rest of each day. Events are pre-aggregated to a few candidates per slot before the join with games. The cost
of each range join is therefore bounded by the calendar, not by the number of games and events per team pair.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.config import MAX_WEEKS, WEEK_KEY
from matchcast.evaluation.metrics import METRIC_EPSILON
from matchcast.features.games import BETTING_LINE_COLUMNS, get_decided_games
from matchcast.features.teams import canonicalize_game_teams, with_name_keys
from matchcast.functions.dates import (
    MICROS_PER_DAY,
    iso_date,
    parse_iso_timestamp,
    utc_midnight,
)
from matchcast.functions.numeric import clip_probability
from matchcast.functions.odds import fair_probability, overround
from matchcast.market.odds import (
    SNAPSHOT_ORDER,
    closing_moneylines,
    flatten_snapshots,
    latest_snapshots,
)
from matchcast.operators.lookups import aggregate_as_lookup
from matchcast.operators.ranking import latest_per_key
from matchcast.runtime import collect_bounded

TEAM_JOIN_KEYS = ["home_key", "away_key"]

# Days to search around a week's game dates, or before and after today if the week has no valid dates.
PADDING_DAYS = 2
DAYS_BEFORE_TODAY, DAYS_AFTER_TODAY = 10, 20
# Games and events are joined on team name keys and a period of this many slots (about a month).
SLOTS_PER_PERIOD = 64


@dataclass(frozen=True)
class SpreadSignConventions:
    """The sign each source uses for a home favourite's spread. This library uses a negative sign."""

    schedule: int = -1
    odds: int = -1


def normalize_spread_sign(df: DataFrame, favourite_sign: int) -> DataFrame:
    return (
        df
        if favourite_sign < 0
        else df.withColumn("spread_line", F.expr("0 - spread_line"))
    )


def _time_slot(timestamp_col: str) -> Column:
    """Return the slot index: even at exactly midnight UTC, and the next odd number for the rest of that day."""
    day_offset = f"pmod(unix_micros({timestamp_col}), {MICROS_PER_DAY})"
    return F.expr(
        f"2 * ((unix_micros({timestamp_col}) - {day_offset}) div {MICROS_PER_DAY}) + int({day_offset} > 0)"
    )


def build_search_windows(schedules: DataFrame, today: dt.date) -> DataFrame:
    """Return the game count and the inclusive window for event start times, per season and week."""
    date_ranges = (
        schedules.withColumn("day", iso_date("gameday"))
        .groupBy(*WEEK_KEY)
        .agg(
            F.expr(
                f"coalesce(min(day) - {PADDING_DAYS}, DATE '{today}' - {DAYS_BEFORE_TODAY}) AS first_day"
            ),
            F.expr(
                f"coalesce(max(day) + {PADDING_DAYS}, DATE '{today}' + {DAYS_AFTER_TODAY}) AS last_day"
            ),
            F.expr("count(*) AS n_games"),
        )
    )
    return date_ranges.select(
        *WEEK_KEY,
        utc_midnight("first_day").alias("window_start"),
        utc_midnight("last_day").alias("window_end"),
        "n_games",
    )


def get_first_game_dates(schedules: DataFrame) -> DataFrame:
    """Return the earliest valid game date per season and week as ``first_day``, or null if there is none."""
    return schedules.groupBy(*WEEK_KEY).agg(
        F.min(iso_date("gameday")).alias("first_day")
    )


def has_undated_week(schedules: DataFrame) -> bool:
    """Return whether any week has no valid game date, which makes its search window depend on today's date."""
    return not get_first_game_dates(schedules).filter("first_day IS NULL").isEmpty()


def with_event_counts(windows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``n_events``, the number of events that start inside the window according to their latest snapshot."""
    start_times = latest_snapshots(snapshots).select(
        parse_iso_timestamp("commence_time").alias("commence_at")
    )
    slot_counts = start_times.groupBy(_time_slot("commence_at").alias("slot")).count()
    return (
        windows.withColumn(
            "slot",
            F.explode(F.sequence(_time_slot("window_start"), _time_slot("window_end"))),
        )
        .join(slot_counts, "slot", "left")
        .groupBy(windows.columns)
        .agg(F.expr("coalesce(sum(count), 0) AS n_events"))
    )


def _select_candidate_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the only possible best matches per ``keys`` and slot: the earliest, latest and lowest-id events."""
    event = f"struct(event_id, unix_micros(commence_at) AS start, fetched_at, {', '.join(BETTING_LINE_COLUMNS)}) AS event"
    sort_keys = (
        "struct(event.start, event.event_id)",
        "struct(-event.start, event.event_id)",
        "event.event_id",
    )
    return (
        events.filter("commence_at IS NOT NULL")
        .select(*keys, _time_slot("commence_at").alias("slot"), F.expr(event))
        .groupBy(*keys, "slot")
        .agg(
            F.expr(
                "array("
                + ", ".join(f"min_by(event, {sort_key})" for sort_key in sort_keys)
                + ") AS events"
            )
        )
        .selectExpr(*keys, "slot", "explode_outer(array_distinct(events)) AS event")
        .selectExpr("*", f"slot div {SLOTS_PER_PERIOD} AS period")
    )


def _match_events(
    games: DataFrame,
    windows: DataFrame,
    events: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``event`` to games with name keys. ``windows`` and the flattened ``events`` also join on ``extra_keys``."""
    games = games.selectExpr("*", "coalesce(gameday, '') AS day_text")
    game_keys = [*TEAM_JOIN_KEYS, *WEEK_KEY, "day_text"]
    join_keys = [*TEAM_JOIN_KEYS, *extra_keys]
    periods = f"explode(sequence(first_slot div {SLOTS_PER_PERIOD}, last_slot div {SLOTS_PER_PERIOD})) AS period"
    slot_ranges = windows.withColumns(
        {
            "first_slot": _time_slot("window_start"),
            "last_slot": _time_slot("window_end"),
        }
    )
    candidates = (
        games.select(*game_keys)
        .distinct()
        # One row per calendar week, so safe to broadcast.
        .join(F.broadcast(slot_ranges), WEEK_KEY)
        .selectExpr("*", periods)
        .withColumn("day_start", F.unix_micros(utc_midnight(iso_date("day_text"))))
        .join(_select_candidate_events(events, join_keys), [*join_keys, "period"])
        .filter("slot BETWEEN first_slot AND last_slot")
    )
    nearest_event = F.expr(
        "min_by(event, struct(abs(event.start - day_start), event.event_id)) AS event"
    )
    return games.join(
        aggregate_as_lookup(candidates, game_keys, nearest_event), game_keys, "left"
    )


def with_matched_event(
    schedules: DataFrame,
    snapshots: DataFrame,
    teams: DataFrame,
    aliases: DataFrame,
    today: dt.date,
    signs: SpreadSignConventions = SpreadSignConventions(),
) -> DataFrame:
    """Add an ``event`` struct with ``event_id``, ``fetched_at`` and the four lines, or null for unmatched games.

    An event matches if it has the same home and away names and starts inside the week's search window. The event
    closest to the start of the game day is selected. On a tie, or without a valid game day, the lowest id is used.
    """
    games = with_name_keys(
        canonicalize_game_teams(
            normalize_spread_sign(schedules, signs.schedule), aliases
        ),
        teams,
    )
    events = normalize_spread_sign(
        flatten_snapshots(latest_snapshots(snapshots)), signs.odds
    )
    return _match_events(games, build_search_windows(schedules, today), events).select(
        *schedules.columns, "event"
    )


def with_event_as_of(
    schedules: DataFrame,
    snapshots: DataFrame,
    teams: DataFrame,
    aliases: DataFrame,
    today: dt.date,
    signs: SpreadSignConventions = SpreadSignConventions(),
) -> DataFrame:
    """Match events like ``with_matched_event``, but ignore snapshots fetched after each game's ``priced_at``.

    ``priced_at`` must have one value per week. Each event's snapshots are first deduplicated to the latest one as of
    each of these cutoffs, regardless of how often the event was polled.
    """
    weeks = schedules.select(*WEEK_KEY, "priced_at").distinct()
    cutoffs = sorted(
        {
            row[0]
            for row in collect_bounded(
                weeks.select(F.unix_micros("priced_at")), MAX_WEEKS, "weeks"
            )
        }
    )
    known_at = F.filter(
        F.lit(cutoffs).cast("array<bigint>"),
        lambda cutoff: cutoff >= F.unix_micros("fetched_at"),
    )
    quotes = normalize_spread_sign(flatten_snapshots(snapshots), signs.odds).withColumn(
        "known_at", known_at
    )
    latest_quotes = latest_per_key(quotes, ["event_id", "known_at"], SNAPSHOT_ORDER)
    quotes_by_cutoff = latest_quotes.withColumn(
        "priced_at", F.explode(F.transform("known_at", F.timestamp_micros))
    )
    events = latest_per_key(quotes_by_cutoff, ["event_id", "priced_at"], SNAPSHOT_ORDER)
    games = with_name_keys(
        canonicalize_game_teams(
            normalize_spread_sign(schedules, signs.schedule), aliases
        ),
        teams,
    )
    windows = build_search_windows(schedules, today).join(weeks, WEEK_KEY)
    return _match_events(games, windows, events, ["priced_at"]).select(
        *schedules.columns, "event"
    )


def fill_missing_lines(games: DataFrame) -> DataFrame:
    """Fill null lines from each game's ``event``, and add ``event_id`` and ``n_filled``. Existing lines are kept."""
    n_filled_expr = " + ".join(
        f"int({line} IS NULL AND event.{line} IS NOT NULL)"
        for line in BETTING_LINE_COLUMNS
    )
    return games.selectExpr(
        f"* EXCEPT (event, {', '.join(BETTING_LINE_COLUMNS)})",
        "event.event_id",
        *(f"coalesce({line}, event.{line}) AS {line}" for line in BETTING_LINE_COLUMNS),
        f"{n_filled_expr} AS n_filled",
    )


def bookmaker_accuracy(games: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Evaluate each bookmaker's closing moneylines against decided games with a matched ``event``."""
    outcomes = (
        get_decided_games(games)
        .groupBy(F.expr("event.event_id AS event_id"))
        .agg(
            F.expr("count_if(y_home = 1) AS won"),
            F.expr("count_if(y_home = 0) AS lost"),
        )
    )
    return (
        closing_moneylines(snapshots)
        .join(outcomes, "event_id")
        .withColumns(
            {
                "p": clip_probability(fair_probability(), METRIC_EPSILON),
                "margin": overround(),
            }
        )
        .groupBy("bookmaker")
        .agg(
            F.expr("sum(won + lost) AS n_games"),
            F.expr("-sum(won * ln(p) + lost * ln(1 - p)) / sum(won + lost) AS logloss"),
            F.expr(
                "sum(won * (1 - p) * (1 - p) + lost * p * p) / sum(won + lost) AS brier"
            ),
            F.expr("sum((won + lost) * margin) / sum(won + lost) AS overround"),
        )
    )
