"""Control and inspect DataFrame partitioning and caching."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyframe.functions.columns import column


def with_partition_id(df: DataFrame, name: str = "partition_no") -> DataFrame:
    """Add each row's partition ID at this point in the plan."""
    return df.withColumn(name, spark_partition_id())


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Prepend a unique ID column without a shuffle. IDs have gaps and are stable only if stored."""
    return df.select(monotonically_increasing_id().alias(name), "*")


def partition_by(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys``. Spark chooses the partition count if none is given.

    Skewed keys produce large partitions. Use :func:`rebalance` when even sizes matter more.
    """
    if not keys:
        raise ValueError("give at least one key")
    keys = [column(key) for key in keys]
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def rebalance(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Repartition evenly, regardless of values. Spark sizes the partitions if no count is given."""
    return df.repartition(num_partitions) if num_partitions else df.hint("rebalance")


def coalesce_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Merge partitions without a shuffle. This also limits parallelism back to the last shuffle."""
    return df.coalesce(num_partitions)


def partition_sizes(
    df: DataFrame, num_partitions: int, name: str = "partition_no"
) -> DataFrame:
    """Count ``records`` per ID added by :func:`with_partition_id`, with 0 for empty partitions."""
    partition_ids = df.sparkSession.range(num_partitions, numPartitions=1)
    counts = df.select(column(name), lit(1).alias("records"))
    counts = counts.union(partition_ids.select(col("id").cast("int"), lit(0)))
    return counts.groupBy(column(name)).agg(F.sum("records").alias("records"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for the duration of the block and unpersist it on exit."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        df.count()
        yield df
    finally:
        df.unpersist()
