"""Top-k and latest-record selection per group.

Spark plans a ``row_number() <= k`` filter as a group limit on both sides of the shuffle, so each input
partition shuffles at most ``k`` rows per group, even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def top_k_overall(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows overall. The result is a single sorted partition, so row IDs give the rank."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .selectExpr("*", f"int(monotonically_increasing_id() + 1) AS {rank_col}")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls rank lowest."""
    return top_k_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "recency"
    ).drop("recency")


def last_non_null(value_sql: str, order_sql: str) -> Column:
    """Return an aggregate that selects the last non-null ``value_sql``, ordered by ``order_sql``."""
    return F.expr(f"max_by({value_sql}, IF({value_sql} IS NULL, NULL, {order_sql}))")
