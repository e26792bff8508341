"""Deduplicate and count rows in a large DataFrame where most rows are distinct.

A plain ``groupBy`` starts with a partial aggregation of each input partition. With few duplicates,
every task buffers or spills its whole input for no benefit. Here only heavily duplicated rows are
aggregated before the shuffle. The rest are aggregated after it, with the partition count scaled to
the input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tallyframe.functions.columns import column
from tallyframe.operators.aggregates import count_rows
from tallyframe.session import bounded_partition_count

ROWS_PER_TASK = 500_000

_SAMPLES_PER_TASK = 128
_FREQUENT_SAMPLES = 32
_SAMPLE_SEED = 1


def count_duplicates(
    df: DataFrame,
    name: str,
    partition_keys: Sequence[str] = (),
    *,
    rows: int | None = None,
) -> DataFrame:
    """Return each distinct row with its occurrence count in ``name``. Nulls compare equal.

    The result is partitioned by ``partition_keys``, so grouping by them needs no further shuffle.
    Without keys, range partitioning keeps similar rows together, which compresses well.
    ``df`` is read more than once, so checkpoint it first if it is nondeterministic. Pass a known
    upper bound on its row count as ``rows`` to skip counting it.
    """
    rows = df.count() if rows is None else rows
    num_partitions = bounded_partition_count(df.sparkSession, rows, ROWS_PER_TASK)
    columns = [column(col_name) for col_name in df.columns]
    row_hash = xxhash64(*columns)
    partial_counts = df.withColumn(name, lit(1).cast("bigint"))
    if skewed_hashes := _find_skewed_hashes(df, row_hash):
        is_skewed = row_hash.isin(skewed_hashes)
        skewed_counts = count_rows(df.filter(is_skewed), df.columns, name)
        partial_counts = partial_counts.filter(~is_skewed).union(skewed_counts)
    if partition_keys:
        partitioned_df = partial_counts.repartition(
            num_partitions, *map(column, partition_keys)
        )
    else:
        partitioned_df = partial_counts.repartitionByRange(num_partitions, *columns)
    return partitioned_df.groupBy(*columns).agg(F.sum(column(name)).alias(name))


def _find_skewed_hashes(df: DataFrame, row_hash: Column) -> list[int]:
    """Return the hashes of rows whose duplicates fill a quarter of a task (at most four per task).

    Sampling only affects where duplicates are aggregated, never the final counts.
    """
    sample = df.sample(min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0), _SAMPLE_SEED)
    counts = sample.groupBy(row_hash.alias("hash")).count()
    return [
        row["hash"]
        for row in counts.filter(col("count") >= _FREQUENT_SAMPLES).collect()
    ]
