"""Exact ranks and percentiles for groups that are too large for a single task.

Each group's sorted values are split into blocks. Block sizes are pre-aggregated into cumulative offsets, so a
window partition only ever holds the rows of one block, or one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.runtime import broadcast_if_small, checkpoint_to_shared_dir

# Log-scale bucketing: each block spans about 1/4096 of (1 + the absolute value).
BLOCKS_PER_LOG_UNIT = 4096
MAX_BROADCAST_BLOCKS = 100_000


def _compute_block_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count (``size``), row offset (``before``) and group size (``n``) per group and ``block``."""
    window_sql = f"PARTITION BY {', '.join(keys) or 'block IS NULL'} ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        df.groupBy(*keys, "block")
        .agg(F.count("*").alias("size"))
        .selectExpr(
            "*",
            f"sum(size) OVER ({window_sql} AND CURRENT ROW) - size AS before",
            f"sum(size) OVER ({window_sql} AND UNBOUNDED FOLLOWING) AS n",
        )
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` into blocks of roughly equal size and add the partition ID as ``block``."""
    # Range boundaries are sampled. Checkpointing keeps them stable across downstream actions and task retries.
    return checkpoint_to_shared_dir(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``. Keys, if any, must not be null."""
    blocked_df = with_range_blocks(df, [*keys, order_by])
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, "block").orderBy(order_by)
    )
    return (
        blocked_df.withColumn(output_col, block_row_number)
        .join(_compute_block_offsets(blocked_df, keys), [*keys, "block"])
        .select(*df.columns, F.expr(f"before + {output_col} AS {output_col}"))
    )


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, block: Column, ranks: Column
) -> DataFrame:
    """Return the non-null values at the given ranks of each group, as ``keys, n, rank, value``.

    ``block`` must be non-decreasing in the value. ``ranks`` is an array of 1-based positions and may reference
    the keys and the group size ``n``. ``df`` is scanned twice, but only blocks containing a requested rank are
    shuffled. Duplicate values are pre-aggregated, so a very frequent value does not cause skew.
    """
    values_df = df.filter(F.isnotnull(value_col)).select(
        *keys, F.col(value_col).alias("value"), block.alias("block")
    )
    target_blocks_df = (
        _compute_block_offsets(values_df, keys)
        .withColumn("ranks", F.array_distinct(ranks))
        .selectExpr(
            *keys,
            "block",
            "before",
            "n",
            "filter(ranks, r -> r > before AND r <= before + size) AS ranks",
        )
        .filter("size(ranks) > 0")
    )
    cumulative_count_sql = f"before + sum(count) OVER (PARTITION BY {', '.join(keys)}, block ORDER BY value)"
    return (
        values_df.join(
            broadcast_if_small(target_blocks_df, MAX_BROADCAST_BLOCKS), [*keys, "block"]
        )
        .groupBy(*target_blocks_df.columns, "value")
        .count()
        .selectExpr("*", f"{cumulative_count_sql} AS up_to")
        .selectExpr(
            *keys,
            "n",
            "explode(filter(ranks, r -> r > up_to - count AND r <= up_to)) AS rank",
            "value",
        )
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of each group's non-null values, and their count ``n``.

    Equivalent to ``F.percentile``, but does not hold all of a group's distinct values in one task's memory.
    """
    positions = {
        name: f"({fraction!r}D * (n - 1))" for name, fraction in fractions.items()
    }
    ranks_sql = ", ".join(
        f"floor({position}) + 1, ceil({position}) + 1"
        for position in positions.values()
    )
    block = F.expr(
        f"signum({value_col}) * rint(log1p(abs({value_col})) * {BLOCKS_PER_LOG_UNIT})"
    )

    def build_interpolation_sql(position: str) -> str:
        lower = f"max(IF(rank = floor({position}) + 1, value, NULL))"
        upper = f"max(IF(rank = ceil({position}) + 1, value, NULL))"
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    bounds_df = values_at_ranks(
        df, keys, value_col, block, F.expr(f"array({ranks_sql})")
    )
    return bounds_df.groupBy(*keys, "n").agg(
        *(
            F.expr(f"{build_interpolation_sql(position)} AS {name}")
            for name, position in positions.items()
        )
    )


def column_percentile(
    df: DataFrame, columns: Sequence[str], fraction: float
) -> dict[str, float]:
    """Compute one exact percentile for each double column. All-null columns are omitted."""
    unpivoted_df = df.unpivot([], list(columns), "name", "value")
    percentile_rows = exact_percentiles(
        unpivoted_df, ["name"], "value", {"percentile": fraction}
    ).collect()
    return {row.name: row.percentile for row in percentile_rows}
