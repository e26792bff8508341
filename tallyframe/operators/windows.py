"""Skew-resistant ranks and running aggregates.

A native window processes each group in one task. :func:`with_window_metrics` splits large groups
into ordered slices, evaluates the window within each slice, and then applies offsets from the
group's other slices. As with a native window, the rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    struct,
    when,
)

from tallyframe.functions.columns import ColumnOrName, all_of, column, row_count
from tallyframe.functions.sort_keys import SortKey, to_sort_columns
from tallyframe.operators.slices import (
    IS_SLICED,
    IS_TIED,
    SLICE,
    TASK,
    repartition_slices,
    find_slice_boundaries,
    with_slices,
)

UNCUT_GROUP_ROWS = 200_000

_ORDER_VALUE = "_order_value"
_CARRY = "_carry"


class _WindowFrame(Enum):
    """The rows within a group that contribute to the current row's metric."""

    EARLIER_ROWS = auto()
    EARLIER_VALUES = auto()
    THROUGH_TIES = auto()
    WHOLE_GROUP = auto()


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


@dataclass(frozen=True)
class WindowMetric:
    """A window function and the logic for merging its per-slice results."""

    reach: _WindowFrame
    inside_slice: Column
    slice_total: Column
    merge_totals: Callable[[Column], Column] = F.sum
    combine: Callable[[Column, Column], Column] = _null_safe_add


def rank() -> WindowMetric:
    """Rank with gaps: one plus the number of rows that sort strictly before the current row."""
    return WindowMetric(_WindowFrame.EARLIER_VALUES, F.rank(), row_count())


def dense_rank() -> WindowMetric:
    """Rank without gaps: one plus the number of distinct sort values strictly before the row."""
    return WindowMetric(
        _WindowFrame.EARLIER_VALUES, F.dense_rank(), count_distinct(_ORDER_VALUE)
    )


def row_number() -> WindowMetric:
    """Number rows from 1. Tied rows stay in one task, so the sort keys should break most ties."""
    return WindowMetric(_WindowFrame.EARLIER_ROWS, F.row_number(), row_count())


def running_count() -> WindowMetric:
    """Count rows up to and including the current row and its ties."""
    return WindowMetric(_WindowFrame.THROUGH_TIES, row_count(), row_count())


def running_sum(value: ColumnOrName) -> WindowMetric:
    """Sum non-null values up to and including the current row and its ties."""
    sum_expr = F.sum(column(value))
    return WindowMetric(_WindowFrame.THROUGH_TIES, sum_expr, sum_expr)


def running_max(value: ColumnOrName) -> WindowMetric:
    """Compute the maximum non-null value up to and including the current row and its ties."""
    max_expr = F.max(column(value))
    return WindowMetric(_WindowFrame.THROUGH_TIES, max_expr, max_expr, F.max, greatest)


def running_min(value: ColumnOrName) -> WindowMetric:
    """Compute the minimum non-null value up to and including the current row and its ties."""
    min_expr = F.min(column(value))
    return WindowMetric(_WindowFrame.THROUGH_TIES, min_expr, min_expr, F.min, least)


def group_sum(value: ColumnOrName) -> WindowMetric:
    """Sum non-null values over the current row's entire group."""
    sum_expr = F.sum(column(value))
    return WindowMetric(_WindowFrame.WHOLE_GROUP, sum_expr, sum_expr)


def with_window_metrics(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[SortKey],
    figures: Mapping[str, WindowMetric],
    *,
    largest_group: int | None = None,
) -> DataFrame:
    """Add window metrics partitioned by ``keys``; with no keys, all rows form one group.

    Ranks and row numbers are ``bigint``. End ``sort_keys`` with a unique column to make running
    aggregates advance row by row. ``df`` is read more than once, so checkpoint it first if it is
    expensive or nondeterministic. If ``largest_group``, an upper bound on rows per group, is at
    most ``UNCUT_GROUP_ROWS``, slicing is skipped and ``df`` is read once.
    """
    if not sort_keys:
        raise ValueError("a window needs an order")
    if conflicting_cols := set(figures) & set(df.columns):
        raise ValueError(
            f"the table already has the columns {sorted(conflicting_cols)}"
        )
    if largest_group is not None and largest_group <= UNCUT_GROUP_ROWS:
        return _apply_native_window(df, keys, sort_keys, figures)
    boundaries = find_slice_boundaries(df, keys, sort_keys)
    if not boundaries.places:
        return _apply_native_window(df, keys, sort_keys, figures)

    sliced_df = with_slices(df, keys, sort_keys, boundaries)
    # Tied rows get identical results, so they only need to be co-located for row numbering.
    spread_ties = all(
        metric.reach is not _WindowFrame.EARLIER_ROWS for metric in figures.values()
    )
    shuffled_df = repartition_slices(sliced_df, keys, boundaries, spread_ties)
    partial_df = _apply_native_window(
        shuffled_df, [*keys, SLICE, TASK], sort_keys, figures
    )

    # Each boundary creates at most three slices, which bounds the broadcast size.
    offsets_df = broadcast(_compute_slice_offsets(sliced_df, keys, sort_keys, figures))
    offsets = col(_CARRY)
    join_condition = all_of(
        column(name).eqNullSafe(offsets[name]) for name in (SLICE, *keys)
    )
    return partial_df.join(offsets_df, join_condition, "left").select(
        *map(column, df.columns),
        *[
            _apply_slice_offset(metric, column(name), offsets[name]).alias(name)
            for name, metric in figures.items()
        ],
    )


def top_ranked(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[SortKey],
    max_rank: int,
    name: str = "rank",
) -> DataFrame:
    """Add a rank column and return each group's rows up to ``max_rank``, including ties.

    Spark applies the limit in every task before the shuffle, so large groups need no slicing.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(*to_sort_columns(sort_keys))
    return df.withColumn(name, F.rank().over(window)).filter(column(name) <= max_rank)


def _apply_native_window(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[SortKey],
    figures: Mapping[str, WindowMetric],
) -> DataFrame:
    window = Window.partitionBy(*map(column, keys)).orderBy(*to_sort_columns(sort_keys))

    def window_expr(metric: WindowMetric) -> Column:
        if metric.reach is _WindowFrame.WHOLE_GROUP:
            return metric.inside_slice.over(_unbounded(window))
        if metric.reach is _WindowFrame.THROUGH_TIES:
            return metric.inside_slice.over(window)
        return metric.inside_slice.over(window).cast("bigint")

    return df.withColumns(
        {name: window_expr(metric) for name, metric in figures.items()}
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[SortKey],
    figures: Mapping[str, WindowMetric],
) -> DataFrame:
    """Return one row of offsets per slice of each sliced group.

    Each metric is aggregated over the preceding slices, the current slice and the entire group.
    """
    slice_totals_df = (
        sliced_df.filter(IS_SLICED)
        .withColumn(_ORDER_VALUE, struct(*[column(key.name) for key in sort_keys]))
        .groupBy(SLICE, *map(column, keys))
        .agg(*[metric.slice_total.alias(name) for name, metric in figures.items()])
    )
    slice_window = Window.partitionBy(*map(column, keys)).orderBy(SLICE)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_exprs = {
        name: struct(
            metric.merge_totals(column(name)).over(preceding_window).alias("earlier"),
            column(name).alias("own"),
            metric.merge_totals(column(name))
            .over(_unbounded(slice_window))
            .alias("whole"),
        )
        for name, metric in figures.items()
    }
    return slice_totals_df.withColumns(offset_exprs).select(struct("*").alias(_CARRY))


def _apply_slice_offset(
    metric: WindowMetric, partial: Column, offset: Column
) -> Column:
    if metric.reach is _WindowFrame.WHOLE_GROUP:
        return when(col(IS_SLICED), offset["whole"]).otherwise(partial)
    if metric.reach is _WindowFrame.THROUGH_TIES:
        partial = when(col(IS_TIED), offset["own"]).otherwise(partial)
    return metric.combine(offset["earlier"], partial)


def _unbounded(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
