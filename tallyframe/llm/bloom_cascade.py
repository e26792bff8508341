"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives from the
universe, the third the members that pass the second, and so on until no false positives remain.
The cascade is then exact for every key in that universe, using a few bits per member.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    expr,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyframe.workspace import checkpoint

# The filters are embedded in the query plan. This limit allows about ten million member keys.
MAX_BITS = 2**28


@dataclass(frozen=True)
class _Filter:
    """A Bloom filter whose ``salts`` distinguish its hash functions from those of other levels."""

    salts: range
    words: Sequence[int]

    @classmethod
    def of(cls, keys: DataFrame, salts: range, word_count: int) -> "_Filter":
        salted = keys.select("key", explode(lit(list(salts))).alias("salt"))
        bit = _bit_index(col("key"), col("salt"), word_count)
        bits_by_word = salted.select(bit.alias("bit")).groupBy(shiftright("bit", 6))
        nonzero_words = dict(
            bits_by_word.agg(expr("bit_or(shiftleft(1L, bit % 64))")).collect()
        )
        return cls(salts, [nonzero_words.get(index, 0) for index in range(word_count)])

    def passes(self, key: Column) -> Column:
        words = from_json(lit(str(list(self.words))), "array<bigint>")

        def is_set(salt: Column) -> Column:
            bit = _bit_index(key, salt, len(self.words))
            return getbit(words[shiftright(bit, 6)], bit % 64) == 1

        return forall(lit(list(self.salts)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters whose levels alternate between member keys and false positives."""

    levels: Sequence[_Filter]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade that distinguishes ``members`` from the other keys in ``universe``.

        Each input has one string column. Duplicates are allowed and nulls are ignored. The universe
        is scanned twice but never shuffled or materialized: the first filter is sized to produce
        about as many false positives as there are members.
        """
        universe = universe.toDF("key").dropna()
        included = checkpoint(members.toDF("key").dropna().distinct())
        num_candidates = universe.agg(approx_count_distinct("key")).first()[0]
        levels, excluded = [], None
        while num_keys := included.count():
            num_hashes = max(round(math.log2(max(num_candidates, 1) / num_keys)), 2)
            word_count = math.ceil(num_keys * num_hashes / math.log(2) / 64)
            if cls(levels).bits + 64 * word_count > MAX_BITS:
                raise ValueError(
                    f"the cascade would exceed {MAX_BITS} bits; divide the list"
                )
            min_salt = levels[-1].salts.stop if levels else 0
            levels.append(
                _Filter.of(included, range(min_salt, min_salt + num_hashes), word_count)
            )
            might_contain = levels[-1].passes(col("key"))
            if excluded is None:
                false_positives = checkpoint(
                    universe.filter(might_contain).distinct()
                ).subtract(included)
            else:
                false_positives = excluded.filter(might_contain)
            included, excluded, num_candidates = (
                checkpoint(false_positives),
                included,
                num_keys,
            )
        return cls(levels)

    @property
    def bits(self) -> int:
        return sum(64 * len(level.words) for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Keys outside the universe may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member


def _bit_index(key: Column, salt: Column, word_count: int) -> Column:
    return pmod(xxhash64(salt, key), lit(64 * word_count)).cast("int")
