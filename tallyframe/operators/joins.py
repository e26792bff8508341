"""Join per-key aggregates back to their source rows using broadcast or salted joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallyframe.functions.columns import column
from tallyframe.session import shuffle_partition_count
from tallyframe.workspace import checkpoint

BROADCAST_BYTES = 64 * 2**20

_ROW_SIDE_JOINS = ("inner", "left", "left_semi", "left_anti")
_BYTES_PER_FIELD = 16
_LANES_PER_TASK = 4
_SAMPLES_PER_LANE = 32
_SAMPLE_SEED = 1


class Lookup:
    """A lookup table with few rows per key, checkpointed and sized once for reuse across joins.

    Tables up to ``BROADCAST_BYTES`` are broadcast to avoid shuffling the other side. For larger
    tables, both sides are shuffled and skewed keys are salted.
    """

    def __init__(self, table: DataFrame):
        self.table = checkpoint(table)
        self._is_small = fits_broadcast(self.table)

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows``, whose join keys may be skewed, to the lookup table."""
        if how not in _ROW_SIDE_JOINS:
            raise ValueError(f"how must be one of {_ROW_SIDE_JOINS}, not {how!r}")
        if self._is_small:
            return rows.join(broadcast(self.table), list(keys), how)
        return SaltedRows(rows, keys).join(self.table, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use :class:`Lookup`."""
    return Lookup(lookup).join(rows, keys, how)


class SaltedRows:
    """Rows salted for shuffle joins. Each skewed key gets buckets in proportion to its frequency.

    Only the lookup rows for skewed keys are replicated, once per salt bucket.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        schema = rows.schema.toNullable()
        self._key_hash = xxhash64(
            *[column(key).cast(schema[key].dataType) for key in keys]
        )
        self._lanes = _allocate_salt_buckets(rows.select(self._key_hash.alias("_key")))
        # Unlike a random salt, the partition ID assigns a row to the same bucket on task retry.
        self._rows = self._with_lane(
            rows, lambda num_buckets: spark_partition_id() % num_buckets
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the salted rows to a lookup table of any size."""
        replicated = self._with_lane(
            lookup, lambda num_buckets: explode(sequence(lit(0), num_buckets - 1))
        )
        return self._rows.join(
            replicated.hint("merge"), [*self._keys, "_lane"], how
        ).drop("_lane")

    def _with_lane(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        keyed_df = df.withColumn("_key", self._key_hash)
        keyed_df = keyed_df.join(broadcast(self._lanes), "_key", "left")
        num_buckets = coalesce("_lanes", lit(1))
        return keyed_df.withColumn("_lane", salt_fn(num_buckets)).drop("_key", "_lanes")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size estimated from the actual values is within ``BROADCAST_BYTES``."""
    row_bytes = sum((_field_bytes(field) for field in df.schema), lit(_BYTES_PER_FIELD))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(_BYTES_PER_FIELD)
    return coalesce(octet_length(value), lit(0)).cast("bigint") + _BYTES_PER_FIELD


def _allocate_salt_buckets(hashes: DataFrame) -> DataFrame:
    """Return bucket counts for keys needing two or more; the bucket total caps the result size."""
    total_buckets = _LANES_PER_TASK * shuffle_partition_count(hashes.sparkSession)
    fraction = min(total_buckets * _SAMPLES_PER_LANE / max(hashes.count(), 1), 1.0)
    counts = hashes.sample(fraction, _SAMPLE_SEED).groupBy("_key").count()
    buckets = counts.select(
        "_key", (col("count") / _SAMPLES_PER_LANE).cast("int").alias("_lanes")
    )
    return checkpoint(buckets.filter(col("_lanes") > 1))
