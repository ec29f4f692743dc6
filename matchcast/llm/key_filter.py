"""A Bloom filter stored as a DataFrame, so that rows with no possible match can skip a shuffle."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tasks import stored

# The filter has at most this many rows of two longs, regardless of key count, so it can always be broadcast.
# The false positive rate is about 1 in 40 at 8 million keys. Far more keys reduce selectivity but not correctness.
FILTER_WORDS = 1 << 20
BITS_PER_KEY = 4


def _bloom_word_index(key_col: str) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(FILTER_WORDS))


def _bloom_bit_mask(key_col: str) -> Column:
    bits = (
        F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64({key_col}), {32 + 6 * n}) & 63))"
        )
        for n in range(BITS_PER_KEY)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter. Each value of column ``key`` sets a few ``_bits`` in the 64-bit word indexed by ``_word``."""

    words: DataFrame
    key: str

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> "KeyFilter":
        return cls(
            stored(
                df.groupBy(_bloom_word_index(key_col).alias("_word")).agg(
                    F.bit_or(_bloom_bit_mask(key_col)).alias("_bits")
                )
            ),
            key_col,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without a shuffle, into rows whose key may be in the filter and rows whose key is definitely not."""
        probed_df = df.withColumn("_word", _bloom_word_index(self.key)).join(
            F.broadcast(self.words), "_word", "left"
        )
        might_contain = (
            F.col("_bits")
            .bitwiseAND(_bloom_bit_mask(self.key))
            .eqNullSafe(_bloom_bit_mask(self.key))
        )
        return probed_df.filter(might_contain).drop("_word", "_bits"), probed_df.filter(
            ~might_contain
        ).drop("_word", "_bits")
