"""Reproducible sampling and splitting, by row or by key.

Row-based sampling treats duplicates independently. It is reproducible only if the input's
partitioning and order are stable, as with file sources; checkpoint shuffled data first.
Key-based sampling depends only on the key and the seed.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rand, shiftrightunsigned, xxhash64

from tallyframe.functions.columns import all_of, column
from tallyframe.workspace import checkpoint

# Used by all sampling queries unless the caller overrides it.
DEFAULT_SEED = 9840099767

_MANTISSA_BITS = 53


def hash_to_uniform(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Hash the keys and seed to a deterministic pseudorandom value in [0, 1)."""
    key_hash = xxhash64(lit(seed).cast("bigint"), *map(column, keys))
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def sample_rows(
    df: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    *,
    with_replacement: bool = False,
) -> DataFrame:
    """Sample rows with probability ``fraction`` (the expected count per row with replacement)."""
    if fraction < 0 or (fraction > 1 and not with_replacement):
        raise ValueError(f"can't draw a share of {fraction}")
    return df.sample(with_replacement, float(fraction), seed)


def sample_keys(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample keys with probability ``fraction`` and return all their rows, without a shuffle.

    Rows with a null in any key column are excluded. A larger fraction selects a superset of keys.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"can't draw a share of {fraction}")
    has_key = all_of(column(key).isNotNull() for key in keys)
    return df.filter(has_key & (hash_to_uniform(keys, seed) < fraction))


def assign_splits(
    df: DataFrame,
    weights: Sequence[float],
    seed: int = DEFAULT_SEED,
    *,
    keys: Sequence[str] = (),
    name: str = "split_no",
) -> DataFrame:
    """Add a zero-based split index using weighted random assignment, by row or by ``keys``."""
    if not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"can't split by the weights {weights}")
    bounds = [
        cumulative_weight / sum(weights)
        for cumulative_weight in accumulate(weights[:-1])
    ]
    split_index = sum(((col("_draw") >= bound).cast("int") for bound in bounds), lit(0))
    with_random_df = df.withColumn(
        "_draw", hash_to_uniform(keys, seed) if keys else rand(seed)
    )
    return with_random_df.withColumn(name, split_index).drop("_draw")


def split_rows(
    df: DataFrame, weights: Sequence[float], seed: int = DEFAULT_SEED
) -> list[DataFrame]:
    """Return one random split per weight, checkpointed so each row is in exactly one split."""
    assigned_df = checkpoint(assign_splits(df, weights, seed, name="_split"))
    return [
        assigned_df.filter(col("_split") == i).drop("_split")
        for i in range(len(weights))
    ]
