"""Bloom filter built from native Spark functions, to prefilter a large table without a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from playlog.workspace import stage

MOST_WORDS = 2**22

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 5


class Sieve:
    """A blocked Bloom filter on a materialised table's ``key`` column, using one word per key.

    The false positive rate is about 1 in 60. The filter is broadcast and capped at ``max_words``
    64-bit words regardless of the key count. Above six keys per word the false positive rate rises,
    but results are unaffected.
    """

    def __init__(self, keys_df: DataFrame, key: str, max_words: int = MOST_WORDS):
        num_words = min(max_words, keys_df.count() // _KEYS_PER_WORD + 1)
        self._word = pmod(xxhash64(key), lit(num_words))
        # shiftleft uses only the low six bits of the shift amount, so the hash needs no modulo.
        masks = (
            expr(f"shiftleft(1L, hash({n}, `{key}`))") for n in range(_BITS_PER_KEY)
        )
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        bloom_df = keys_df.groupBy(self._word.alias("word")).agg(
            bit_or(self._bits).alias("bits")
        )
        self._table = stage(bloom_df.toDF("sieve_word", "sieve_bits"), "sieve")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that might match a key and rows that definitely do not."""
        joined = df.join(
            broadcast(self._table), self._word == col("sieve_word"), "left"
        )
        is_hit = col("sieve_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return tuple(
            joined.filter(cond).drop(*self._table.columns) for cond in (is_hit, ~is_hit)
        )
