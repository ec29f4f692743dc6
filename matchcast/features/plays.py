"""Play-level transformations: deduplication, scrimmage play flags and elapsed game clock.

Plays are by far the largest table, so they are shuffled once, by game, with only the columns a job needs.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.columns import non_key_columns, struct_sql
from matchcast.operators.lookups import key_hash, split_by_key_hashes
from matchcast.operators.ordering import with_range_blocks
from matchcast.operators.windows import with_blocked_window_columns

PLAY_KEY = ["game_id", "play_id"]
PLAY_CONTEXT_COLUMNS = ["season", "week", "posteam", "defteam"]
CLOCK_COL = "game_seconds_remaining"

# Games are split into blocks of this many play ids to limit skew. A normal game fits in one block; an oversized
# game is spread across partitions.
PLAY_IDS_PER_BLOCK = 8_192
GAME_BLOCK_KEY = ["game_id", "play_block"]

IS_SCRIMMAGE = (
    "play_type IN ('pass', 'run') AND coalesce(qb_kneel, 0) = 0 AND coalesce(qb_spike, 0) = 0 "
    "AND coalesce(two_point_attempt, 0) = 0"
)

# Each flag is 1 where its condition is true, and 0 where it is false or null.
PLAY_FLAGS = {
    "is_pass": "play_type = 'pass'",
    "is_run": "play_type = 'run'",
    "is_d3": "down = 3",
    "exp_pass": "play_type = 'pass' AND (yards_gained >= 20 OR air_yards >= 20)",
    "exp_run": "play_type = 'run' AND yards_gained >= 10",
    "is_close": "wp BETWEEN 0.2D AND 0.8D",
    "is_lead": "wp >= 0.9D",
    "is_trail": "score_differential <= -7",
    "has_motion": r"motion RLIKE '[^ \t\r\n]'",
    "is_shotgun": "contains(lower(offense_formation), 'shotgun')",
    "is_under_center": "contains(lower(offense_formation), 'under center')",
}
# Score-based fallbacks for the game state flags, used when the feed's win probability is entirely null.
SCORE_STATE_FLAGS = {
    "is_close": "abs(coalesce(score_differential, 0)) <= 7",
    "is_lead": "score_differential >= 14",
}
PRESSURE_EVENTS_SQL = "coalesce(sack, 0) + coalesce(qb_hit, 0) + coalesce(pressure, 0)"


def play_block_expr(play_id_col: str = "play_id") -> str:
    """Return SQL for ``play_block``, the block of a game that contains a play id."""
    return f"{play_id_col} div {PLAY_IDS_PER_BLOCK} AS play_block"


def pack_flags_expr(conditions: Mapping[str, str]) -> str:
    """Return SQL for the ``flags`` bitmask, with one bit per condition.

    Packing reduces shuffle size, because every field of a row takes eight bytes.
    """
    return (
        " + ".join(
            f"IF({sql}, {1 << bit}, 0)" for bit, sql in enumerate(conditions.values())
        )
        + " AS flags"
    )


def unpack_flags_exprs(conditions: Mapping[str, str]) -> list[str]:
    return [
        f"shiftright(flags, {bit}) & 1 AS {name}" for bit, name in enumerate(conditions)
    ]


def _group_plays_into_blocks(plays: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Group by ``GAME_BLOCK_KEY`` and ``apart``, collecting ``plays`` as a set of structs with ``play_id`` first.

    A plain ``distinct`` would scatter a game's plays across partitions, and every later step by game or team would
    shuffle them all again. ``collect_set`` removes any number of duplicates map-side, before the shuffle, and never
    holds more plays than a block has ids.
    """
    fields = ["play_id", *non_key_columns(plays, [*PLAY_KEY, *apart])]
    return (
        plays.selectExpr("game_id", *apart, f"{struct_sql(fields)} AS play")
        .groupBy("game_id", F.expr(play_block_expr("play.play_id")), *apart)
        .agg(F.expr("collect_set(play) AS plays"))
    )


def distinct_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays and partition them by ``GAME_BLOCK_KEY``. Prune columns first: all of them are shuffled."""
    return _group_plays_into_blocks(plays).selectExpr(*GAME_BLOCK_KEY, "inline(plays)")


def split_duplicate_candidates(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split plays into possible duplicates, to pass to ``distinct_plays``, and unique plays that need no shuffle.

    Intended for jobs that keep every column: only the key hashes are shuffled to make the split.
    """
    duplicate_hashes = (
        plays.groupBy(key_hash(PLAY_KEY)).count().filter("count > 1").drop("count")
    )
    return split_by_key_hashes(plays, PLAY_KEY, duplicate_hashes)


def timed_plays(plays: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Deduplicate plays and add ``play_sec``: the game clock elapsed since the previous play by either team.

    ``play_sec`` is 0 where the elapsed time is unknown or negative. A block's first play needs the previous block's
    last clock value, which is joined only if some game may span several blocks; Parquet statistics answer that check
    without a scan. ``apart`` lists extra non-null grouping columns: each group is timed as a separate game.
    """
    if plays.filter(
        f"play_id >= {PLAY_IDS_PER_BLOCK} OR play_id <= -{PLAY_IDS_PER_BLOCK}"
    ).isEmpty():
        blocks = _group_plays_into_blocks(plays, apart).selectExpr(
            "*", "double(NULL) AS clock_before"
        )
    else:
        blocks = _group_plays_into_blocks(plays, apart).join(
            _get_preceding_block_clocks(plays, apart), [*GAME_BLOCK_KEY, *apart], "left"
        )
    lagged_clocks = (
        f"slice(concat(array(clock_before), plays.{CLOCK_COL}), 1, size(plays))"
    )
    return (
        blocks.withColumn("plays", F.sort_array("plays"))
        .selectExpr(
            *GAME_BLOCK_KEY,
            *apart,
            f"inline(arrays_zip(plays, {lagged_clocks})) AS (play, earlier_clock)",
        )
        .selectExpr(
            *GAME_BLOCK_KEY,
            *apart,
            "play.*",
            f"greatest(earlier_clock - play.{CLOCK_COL}, 0D) AS play_sec",
        )
    )


def _get_preceding_block_clocks(plays: DataFrame, apart: Sequence[str]) -> DataFrame:
    """Return ``clock_before``, the previous block's last clock value, for each block that has one.

    With sparse ids a game can have as many blocks as plays, so the blocks are themselves split into ranges.
    """
    block_end_clocks = plays.groupBy("game_id", *apart, F.expr(play_block_expr())).agg(
        F.expr(f"max_by({CLOCK_COL}, play_id) AS last_clock")
    )
    lagged_clocks = with_blocked_window_columns(
        with_range_blocks(
            block_end_clocks.withColumn("series", F.struct("game_id", *apart)),
            ["series", "play_block"],
        ),
        key="series",
        block="block",
        order=["play_block"],
        reach=1,
        columns=lambda window_spec: {
            "clock_before": f"lag(last_clock) OVER ({window_spec})"
        },
    )
    return lagged_clocks.select(*GAME_BLOCK_KEY, *apart, "clock_before").filter(
        "clock_before IS NOT NULL"
    )


def get_scrimmage_plays(plays: DataFrame, measures: Collection[str]) -> DataFrame:
    """Return deduplicated scrimmage plays (ordinary passes and runs) with their key and the requested measures.

    A measure is one of ``PLAY_FLAGS``, a source column, ``pressure_events`` or ``play_sec``.
    """
    scrimmage_plays, conditions = plays.filter(IS_SCRIMMAGE), PLAY_FLAGS
    if (
        SCORE_STATE_FLAGS.keys() & set(measures)
        and scrimmage_plays.filter("wp IS NOT NULL").isEmpty()
    ):
        conditions = PLAY_FLAGS | SCORE_STATE_FLAGS
    source_exprs = {
        "pressure_events": f"{PRESSURE_EVENTS_SQL} AS pressure_events",
        "play_sec": CLOCK_COL,
    }
    select_exprs = list(
        dict.fromkeys(
            source_exprs.get(name, name) for name in measures if name not in conditions
        )
    )

    flags = {
        name: condition for name, condition in conditions.items() if name in measures
    }
    if flags:
        select_exprs.append(pack_flags_expr(flags))
    deduped_plays = (timed_plays if "play_sec" in measures else distinct_plays)(
        scrimmage_plays.selectExpr(*PLAY_KEY, *select_exprs)
    )
    return deduped_plays.selectExpr("*", *unpack_flags_exprs(flags)).drop("flags")
