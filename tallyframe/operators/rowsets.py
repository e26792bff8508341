"""Union DataFrames, and deduplicate or replicate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from tallyframe.functions.columns import column
from tallyframe.session import shuffle_partition_count
from tallyframe.sources.generated import from_rows

_DUPLICATES_PER_CHUNK = 10_000
_MAX_LOCAL_DUPLICATES = 1_000


def distinct_rows(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return distinct combinations of the columns (all by default), treating nulls as equal."""
    return df.select(*map(column, names or df.columns)).distinct()


def repeat_rows(df: DataFrame, copies: str, number: str | None = None) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, then drop that column.

    This is the inverse of a group-by count. Large counts are expanded in chunks across tasks.
    If given, ``number`` names an output column holding each copy's zero-based index.
    """
    chunk_ids = sequence(lit(0), floor((column(copies) - 1) / _DUPLICATES_PER_CHUNK))
    chunks_df = df.filter(column(copies) > 0).withColumn("_run", explode(chunk_ids))
    # Chunks are small until exploded, so AQE must not coalesce their partitions by size.
    shuffled_df = chunks_df.repartition(
        shuffle_partition_count(df.sparkSession), *map(column, chunks_df.columns)
    )
    chunk_offset = col("_run") * _DUPLICATES_PER_CHUNK
    chunk_size = least(column(copies) - chunk_offset, lit(_DUPLICATES_PER_CHUNK)).cast(
        "int"
    )
    repeated_df = shuffled_df.withColumn(
        "_copy", explode(sequence(lit(0), chunk_size - 1))
    )
    if number:
        repeated_df = repeated_df.withColumn(number, chunk_offset + col("_copy"))
    return repeated_df.drop(copies, "_run", "_copy")


def repeat_rows_in_place(df: DataFrame, copies: str) -> DataFrame:
    """Replicate rows like :func:`repeat_rows`, optimized for mostly small counts.

    Rows with small counts are exploded within their partition; only the rest are shuffled.
    Transformations since the last shuffle of ``df`` run twice, so they must be deterministic.
    """
    exceeds_limit = column(copies) > _MAX_LOCAL_DUPLICATES
    local_copies = array_repeat(
        lit(0), when(~exceeds_limit, column(copies).cast("int"))
    )
    exploded_df = df.withColumn("_copy", explode(local_copies)).drop(copies, "_copy")
    return exploded_df.union(repeat_rows(df.filter(exceeds_limit), copies))


def append_rows(df: DataFrame, rows: Iterable[Sequence]) -> DataFrame:
    """Append literal rows by column position, raising an error if any don't match the schema."""
    return df.union(from_rows(df.sparkSession, rows, df.schema))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Mismatched column types raise an error, since Spark's implicit cast could fail or lose data
    much later.
    """
    dfs, types = list(dfs), {}
    for name, data_type in (field for df in dfs for field in df.dtypes):
        if types.setdefault(name.lower(), data_type) != data_type:
            raise ValueError(
                f"column {name!r} is both {types[name.lower()]} and {data_type}"
            )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union like :func:`union_by_name`, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
