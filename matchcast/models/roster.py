"""Assign every team, quarterback and coach a *slot*: its index in a model's weight vector.

The mapping is kept in a lookup table. Each game's six slots are looked up once, so fitting needs no further joins.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.config import SIDES
from matchcast.features.vocabulary import DOMAINS, explode_game_tokens
from matchcast.functions.numeric import double_array_literal
from matchcast.operators.lookups import skew_safe_left_join
from matchcast.runtime import written

# The slot reserved for null or unseen identities, which never has a weight.
UNKNOWN_SLOT = 0
# A game's slots are ordered by domain, with home before away.
SLOT_SIGNS = np.tile([1.0, -1.0], len(DOMAINS))
HAS_UNKNOWN_PERSONNEL = f"array_contains(slice(slots, 3, 4), {UNKNOWN_SLOT})"

# Broadcast rosters up to this size to avoid shuffling the potentially wide game rows once per slot.
MAX_BROADCAST_SLOTS = 1_000_000

_ROW_BITS = 33


@dataclass(frozen=True)
class Roster:
    """A slot lookup ``table`` with columns ``domain, token, n_games, slot``. ``n_slots`` includes ``UNKNOWN_SLOT``."""

    table: DataFrame
    n_slots: int

    @classmethod
    def of(cls, games: DataFrame) -> "Roster":
        """Assign contiguous slots from per-partition row numbers, collecting only the partition sizes for offsets."""
        counts_df = (
            explode_game_tokens(games)
            .groupBy("domain", "token")
            .agg(F.count("*").alias("n_games"))
        )
        indexed_df = written(
            counts_df.withColumn("id", F.monotonically_increasing_id())
        )
        partition_id = F.shiftright("id", _ROW_BITS).cast("int")
        row_number = F.col("id") % (1 << _ROW_BITS)
        partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
        offsets = np.cumsum(
            [
                UNKNOWN_SLOT + 1,
                *(
                    partition_sizes.get(i, 0)
                    for i in range(max(partition_sizes, default=0) + 1)
                ),
            ]
        )
        slot = double_array_literal(offsets)[partition_id].cast("bigint") + row_number
        return cls(indexed_df.withColumn("slot", slot).drop("id"), int(offsets[-1]))

    def with_slots(self, games: DataFrame) -> DataFrame:
        """Add the array column ``slots``, in the order of ``SLOT_SIGNS``."""
        slots_df = self.table.selectExpr("concat(domain, ':', token)", "slot")
        slot_columns = []
        should_broadcast = self.n_slots <= MAX_BROADCAST_SLOTS
        for domain, identity in DOMAINS.items():
            for side in SIDES:
                slot_columns.append(f"_{side}_{domain}_slot")
                keyed_df = games.withColumn(
                    "_name", F.concat(F.lit(f"{domain}:"), f"{side}_{identity.token}")
                )
                lookup_df = slots_df.toDF("_name", slot_columns[-1])
                if should_broadcast:
                    games = keyed_df.join(F.broadcast(lookup_df), "_name", "left")
                else:
                    games = skew_safe_left_join(keyed_df, lookup_df, ["_name"])
        slots = F.array(
            *(F.coalesce(name, F.lit(UNKNOWN_SLOT)) for name in slot_columns)
        )
        return games.withColumn("slots", slots).drop("_name", *slot_columns)
