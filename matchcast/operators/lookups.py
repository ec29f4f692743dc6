"""Joins between a lookup table with one row per key and a DataFrame that may have hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.runtime import written

# Only the most frequent keys are salted, so any key past this limit holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_HASHES = 4_000_000


def aggregate_as_lookup(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply ``groupBy(keys).agg(...)`` so that a later join on the same keys can still split skewed partitions.

    Adaptive query execution (AQE) splits a partition only if both sides of the join come straight from a shuffle.
    Grouping by the keys as one struct keeps Spark from fusing this aggregate into the stage of that join.
    """
    return (
        df.groupBy(F.struct(*keys).alias("_key"))
        .agg(*aggregates)
        .selectExpr("_key.*", "* EXCEPT (_key)")
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _is_skew_join_enabled(df: DataFrame) -> bool:
    aqe_flags = ("enabled", "skewJoin.enabled", "forceOptimizeSkewedJoin")
    return all(
        df.sparkSession.conf.get(f"spark.sql.adaptive.{flag}") == "true"
        for flag in aqe_flags
    )


def find_hot_keys(df: DataFrame, key: Column, n_tasks: int) -> dict[int, int]:
    """Map each hot value of a non-null integer key to the number of tasks its rows would fill.

    A value is hot if it has more rows than the average task.
    """
    counts_df = (
        df.select(key.alias("key")).rollup("key").count().orderBy(F.desc("count"))
    )
    top_counts = dict(counts_df.take(MAX_HOT_KEYS + 1))
    rows_per_task = top_counts.pop(None, 0) / n_tasks
    return {
        value: math.ceil(count / rows_per_task)
        for value, count in top_counts.items()
        if count > max(rows_per_task, 1)
    }


def skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``lookup_df``, spreading hot keys across tasks with or without AQE.

    Unless AQE handles the skew or one side is small enough to broadcast, ``find_hot_keys`` scans the join keys.
    Rows with a hot key are salted with a hash of their content, so task retries are deterministic. Only the lookup
    rows of hot keys are replicated for each salt.
    """
    if (
        df.isStreaming
        or _is_skew_join_enabled(df)
        or is_broadcastable(lookup_df)
        or is_broadcastable(df)
    ):
        return df.join(lookup_df, list(keys), "left")
    hashed_key = key_hash(keys)
    hot_keys = find_hot_keys(
        df, hashed_key, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    if not hot_keys:
        return df.join(lookup_df, list(keys), "left")
    # Use several salts per task's worth of rows to even out the load when salts collide in one partition.
    n_salts = F.coalesce(
        4
        * F.try_element_at(
            F.map_from_arrays(F.lit([*hot_keys]), F.lit([*hot_keys.values()])),
            hashed_key,
        ),
        F.lit(1),
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash("*"), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast("string") for name in keys))


def split_by_key_hashes(
    df: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and non-matches without a shuffle. Only candidates need an exact key check.

    ``hashes_df`` holds the ``key_hash`` of each key to match. If it is too large to broadcast, every row is a candidate.
    """
    lookup_df = written(hashes_df.toDF("_hash"))
    if lookup_df.count() > MAX_BROADCAST_HASHES:
        return df, df.limit(0)
    hash_matches = key_hash(keys) == lookup_df["_hash"]
    return df.join(F.broadcast(lookup_df), hash_matches, "left_semi"), df.join(
        F.broadcast(lookup_df), hash_matches, "left_anti"
    )
