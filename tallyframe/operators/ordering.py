"""Sort, number and limit rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallyframe.functions.columns import column, row_count
from tallyframe.functions.sort_keys import SortKey, ascending, to_sort_columns
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.joins import lookup_join
from tallyframe.operators.rowsets import repeat_rows
from tallyframe.operators.windows import with_window_metrics, row_number, running_sum
from tallyframe.workspace import checkpoint

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def sort_rows(df: DataFrame, order: Sequence[SortKey]) -> DataFrame:
    """Sort the DataFrame globally.

    Ties are broken by source partition ID to avoid skew, since Spark would otherwise send all
    rows with a frequent value to one task.
    """
    salted_df = df.withColumn("_tie", spark_partition_id())
    return salted_df.orderBy(*to_sort_columns(order), "_tie").drop("_tie")


def first_rows(df: DataFrame, limit: int, order: Sequence[SortKey] = ()) -> DataFrame:
    """Return the first ``limit`` rows as a preview, or arbitrary rows if no order is given.

    Each task keeps only its own top rows, which avoids a global sort.
    """
    return (df.orderBy(*to_sort_columns(order)) if order else df).limit(limit)


def top_rows(
    df: DataFrame, limit: int, order: Sequence[SortKey], name: str = "position"
) -> DataFrame:
    """Return :func:`first_rows` with a 1-based row number as the first column."""
    numbered_df = sort_within_partitions(
        first_rows(df, limit, order).coalesce(1), order, name
    )
    return numbered_df.select(column(name).cast("int"), *map(column, df.columns))


def sort_within_partitions(
    df: DataFrame, order: Sequence[SortKey], name: str = "position"
) -> DataFrame:
    """Sort each partition without a shuffle and add a 1-based row number within the partition."""
    position = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK) + 1
    return df.sortWithinPartitions(*to_sort_columns(order)).withColumn(name, position)


def number_rows(
    df: DataFrame,
    order: Sequence[SortKey],
    name: str = "position",
    *,
    keys: Sequence[str] = (),
    tie_breaker: Column | None = None,
) -> DataFrame:
    """Prepend a consecutive 1-based row number, globally or within each group of ``keys``.

    ``tie_breaker`` lets large groups of tied rows be numbered across multiple tasks, and must be
    deterministic. Without one, rows are assigned IDs and checkpointed to keep those IDs stable.
    """
    if tie_breaker is None:
        keyed_df = checkpoint(df.withColumn("_tie", monotonically_increasing_id()))
    else:
        keyed_df = df.withColumn("_tie", tie_breaker)
    numbered_df = with_window_metrics(
        keyed_df, keys, [*order, ascending("_tie")], {name: row_number()}
    )
    return numbered_df.select(*map(column, [name, *df.columns]))


def number_duplicate_rows(
    df: DataFrame, order: Sequence[SortKey], name: str = "position"
) -> DataFrame:
    """Number rows like :func:`number_rows`, optimized for heavily duplicated data.

    Each distinct row is shuffled and sorted once, then expanded over its range of row numbers.
    Ties are broken by the remaining columns, so the result is deterministic.
    """
    counts = checkpoint(count_rows(df, df.columns, "_copies"))
    tie_breakers = map(ascending, df.drop(*[key.name for key in order]).columns)
    cumulative = with_window_metrics(
        counts, [], [*order, *tie_breakers], {"_last": running_sum("_copies")}
    )
    position = (col("_last") - col("_number")).alias(name)
    return repeat_rows(cumulative, "_copies", "_number").select(
        position, *map(column, df.columns)
    )


def number_pages(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    rows_per_page: int,
    name: str = "page",
    *,
    tie_breaker: Column | None = None,
) -> DataFrame:
    """Assign 1-based page numbers within each sorted group; see :func:`number_rows`."""
    if rows_per_page < 1:
        raise ValueError("a page needs room for at least one row")
    numbered_df = number_rows(df, order, name, keys=keys, tie_breaker=tie_breaker)
    return numbered_df.withColumn(name, ceil(column(name) / rows_per_page))


def with_null_ordering_ranks(df: DataFrame, name: str) -> DataFrame:
    """Add ascending and descending ranks by one column, with nulls first and nulls last.

    The four ranks ``up_nulls_first``, ``up_nulls_last``, ``down_nulls_first`` and
    ``down_nulls_last`` are all derived from the row count per value. Only those counts are
    sorted, then joined back to the input.
    """
    is_null = column(name).isNull()
    counts = checkpoint(count_rows(df, [name], "_rows"))
    sums = [zeroifnull(F.sum(when(cond, col("_rows")))) for cond in (is_null, ~is_null)]
    distinct_count, null_count, non_null_count = counts.agg(row_count(), *sums).first()
    cumulative = with_window_metrics(
        counts.filter(~is_null),
        [],
        [ascending(name)],
        {"_through": running_sum("_rows")},
        largest_group=distinct_count,
    )
    offsets = {
        "up": col("_through") - col("_rows"),
        "down": non_null_count - col("_through"),
    }
    ranks = {}
    for direction, offset in offsets.items():
        ranks[f"{direction}_nulls_first"] = 1 + when(is_null, 0).otherwise(
            offset + null_count
        )
        ranks[f"{direction}_nulls_last"] = 1 + when(is_null, non_null_count).otherwise(
            offset
        )
    ranked_df = lookup_join(df, cumulative, [name], "left").withColumns(ranks)
    return ranked_df.select(*map(column, df.columns), *ranks)
