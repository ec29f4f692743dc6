"""Trailing windows and as-of joins over an entity's history.

Window frames are SQL strings because a feature table has hundreds of them, and strings reach the JVM in one call.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from matchcast.config import WEEK_KEY
from matchcast.operators.columns import non_key_columns, quoted

# Only safe on tables with one row per team and week, where the number of weeks bounds the partition size.
TEAM_WINDOW = "PARTITION BY team ORDER BY season, week"


def trailing_mean_sql(
    value_sql: str, window_spec: str, rows: int, needs: int = 1, lag: int = 1
) -> str:
    """Return SQL for a rolling mean over ``rows`` rows, null if fewer than ``needs`` values are non-null.

    The frame ends ``lag`` rows before the current row: 1 excludes the current row and 0 includes it.
    """
    over_clause = f"OVER ({window_spec} ROWS BETWEEN {rows + lag - 1} PRECEDING AND {lag} PRECEDING)"
    mean_sql = f"avg({value_sql}) {over_clause}"
    return (
        mean_sql
        if needs == 1
        else f"IF(count({value_sql}) {over_clause} >= {needs}, {mean_sql}, NULL)"
    )


def with_blocked_window_columns(
    df: DataFrame,
    key: str,
    block: str,
    order: Sequence[str],
    reach: int,
    columns: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows, without moving a hot key into one partition.

    ``block`` is a SQL expression that splits a key's ordered rows into contiguous ranges. ``columns`` takes a
    window spec (PARTITION BY and ORDER BY) and returns the SQL for each new column by name.

    Rows whose lookback fits inside their block are computed there. The first rows of each block are recomputed
    in a second window, which holds only the first and last ``reach`` rows of each of the key's blocks.
    """
    block_window = f"PARTITION BY {key}, {block} ORDER BY {', '.join(order)}"
    boundary_window = f"PARTITION BY {key}, IF(_first OR _last, NULL, {block}) ORDER BY {', '.join(order)}"
    per_block_df = df.selectExpr(
        "*",
        f"row_number() OVER ({block_window}) <= {reach} AS _first",
        f"lead({order[0]} IS NULL, {reach}) OVER ({block_window}) IS NULL AS _last",
        *(f"{sql} AS {name}" for name, sql in columns(block_window).items()),
    )
    return per_block_df.selectExpr(
        *map(quoted, df.columns),
        *(
            f"IF(_first, {sql}, {name}) AS {name}"
            for name, sql in columns(boundary_window).items()
        ),
    )


def as_of_join(spine_df: DataFrame, facts_df: DataFrame, entity: str) -> DataFrame:
    """For each entity and week in ``spine_df``, return each fact column's last non-null value from earlier weeks.

    ``facts_df`` must have at most one row per entity, season and week, as does the result, so the number of weeks
    bounds the window size. Wrap columns in a struct to ensure they come from the same row.
    """
    keys = [*WEEK_KEY, entity]
    spine_keys_df = (
        spine_df.select(*keys).distinct().selectExpr("*", "false AS _is_fact")
    )
    timeline_df = facts_df.selectExpr("*", "true AS _is_fact").unionByName(
        spine_keys_df, allowMissingColumns=True
    )
    over_clause = f"OVER (PARTITION BY {entity} ORDER BY season, week, _is_fact ROWS UNBOUNDED PRECEDING)"
    forward_fill_exprs = [
        f"last({quoted(name)}, true) {over_clause} AS {quoted(name)}"
        for name in non_key_columns(facts_df, keys)
    ]
    return (
        timeline_df.selectExpr(*keys, "_is_fact", *forward_fill_exprs)
        .filter("NOT _is_fact")
        .drop("_is_fact")
    )
