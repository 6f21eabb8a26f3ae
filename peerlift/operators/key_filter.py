"""A Bloom filter stored as a small table, used to prune non-matching rows before a shuffle join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from peerlift.functions.frames import aggregate, derive_columns
from peerlift.session import fits_broadcast
from peerlift.sources.scratch import materialize

# Each key sets one bit in each word of its bucket. At this load, the false positive rate is about 1 in 400.
_WORDS, _KEYS_PER_BUCKET = 4, 16
_BIT_MASKS = {
    f"_word_{i}": f"(1L << int((_hash >> {6 * i}) & 63))" for i in range(_WORDS)
}


def _add_hash_bucket(
    df: DataFrame, key_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    # Cast to string so that equal numbers of different widths (e.g. int and bigint) get the same hash.
    hashed = derive_columns(
        df, _hash=f"xxhash64({', '.join(f'string({col})' for col in key_cols)})"
    )
    return derive_columns(hashed, _bucket=f"pmod(_hash >> {6 * _WORDS}, {num_buckets})")


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over join keys. It can give false positives, but never false negatives.

    Its size is capped at the broadcast limit. Beyond that capacity, the false positive rate increases.
    """

    bits: DataFrame
    key: Sequence[str]
    buckets: int

    @classmethod
    def of(cls, keys: DataFrame, approx_count: int) -> KeyFilter:
        """Build a filter from the rows of ``keys``, sized for ``approx_count`` entries."""
        num_buckets = max(math.ceil(approx_count / _KEYS_PER_BUCKET), 1)
        while num_buckets > 1 and not fits_broadcast(keys.sparkSession, num_buckets):
            num_buckets //= 2
        word_aggs = {word: f"bit_or({mask})" for word, mask in _BIT_MASKS.items()}
        bits = aggregate(
            _add_hash_bucket(keys, keys.columns, num_buckets), ["_bucket"], word_aggs
        )
        return cls(materialize(bits), keys.columns, num_buckets)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        probed = _add_hash_bucket(df, self.key, self.buckets).join(
            broadcast(self.bits), "_bucket", "left"
        )
        may_match = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in _BIT_MASKS.items()
        )
        return probed.filter(may_match).select(df.columns), probed.filter(
            f"({may_match}) IS NOT TRUE"
        ).select(df.columns)
