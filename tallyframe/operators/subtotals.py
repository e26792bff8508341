"""Grouping sets, rollups and cubes.

Rows are pre-aggregated by all dimensions, and coarser groupings are merged from those partial
aggregates. Spark's native implementation would duplicate every input row once per grouping set.

Each result row has a ``level``, equivalent to SQL's ``grouping_id``: one bit per dimension, most
significant first, set when that dimension is rolled up. Only the level distinguishes a subtotal
from a group whose key is null.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    zeroifnull,
)

from tallyframe.functions.columns import ColumnOrName, column, row_count
from tallyframe.operators.rowsets import union_by_name

LEVEL = "level"


@dataclass(frozen=True)
class Measure:
    """A three-phase aggregate: aggregate rows, merge the partial results, then finalize."""

    of_rows: Column
    of_cells: Callable[[Column], Column]
    finish: Callable[[Column], Column] = column


def total(value: ColumnOrName) -> Measure:
    """Sum the non-null values; the result is null if there are none."""
    return Measure(F.sum(column(value)), F.sum)


def line_count(count_col: str | None = None) -> Measure:
    """Count rows, or sum ``count_col`` if the rows hold pre-aggregated line counts."""
    return Measure(
        F.sum(column(count_col)) if count_col else row_count(), F.sum, zeroifnull
    )


def distinct_estimate(value: ColumnOrName, precision: int = 13) -> Measure:
    """Estimate the distinct count of integers or strings using HyperLogLog.

    The relative error is approximately 2**(-precision/2).
    """
    return Measure(
        hll_sketch_agg(column(value), precision), hll_union_agg, hll_sketch_estimate
    )


def grouping_sets(
    df: DataFrame,
    dimensions: Sequence[str],
    groupings: Collection[Collection[str]],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute the measures for each listed subset of the dimensions.

    The empty subset is the grand total, which produces a row even if the input is empty.
    """
    requested_sets = list(dict.fromkeys(frozenset(grouping) for grouping in groupings))
    base_set = frozenset(dimensions)
    if not requested_sets or not all(
        grouping <= base_set for grouping in requested_sets
    ):
        raise ValueError(
            f"give one or more groupings of the dimensions {list(dimensions)}"
        )

    base_df = df.groupBy(*map(column, dimensions)).agg(
        *[measure.of_rows.alias(name) for name, measure in measures.items()]
    )
    merge_exprs = [
        measure.of_cells(column(name)).cast(base_df.schema[name].dataType).alias(name)
        for name, measure in measures.items()
    ]
    level_dfs = [
        base_df.withColumn(LEVEL, lit(0)).filter(lit(base_set in requested_sets))
    ]
    if subtotal_sets := [
        list(map(column, sorted(g))) for g in requested_sets if g and g != base_set
    ]:
        grouped = base_df.groupingSets(subtotal_sets, *map(column, dimensions))
        level_dfs.append(
            grouped.agg(grouping_id().cast("int").alias(LEVEL), *merge_exprs)
        )
    if dimensions and frozenset() in requested_sets:
        level_dfs.append(
            base_df.agg(*merge_exprs).withColumn(LEVEL, lit(2 ** len(dimensions) - 1))
        )
    final_exprs = [
        measure.finish(column(name)).alias(name) for name, measure in measures.items()
    ]
    return union_by_name(level_dfs).select(
        LEVEL, *map(column, dimensions), *final_exprs
    )


def rollup(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Measure],
    levels: Collection[int] | None = None,
) -> DataFrame:
    """Aggregate each level of a hierarchy up to the grand total, or only the given ``levels``."""
    all_levels = [2**num_rolled_up - 1 for num_rolled_up in range(len(dimensions) + 1)]
    return grouping_sets(
        df,
        dimensions,
        _levels_to_grouping_sets(dimensions, all_levels, levels),
        measures,
    )


def cube(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Measure],
    levels: Collection[int] | None = None,
) -> DataFrame:
    """Aggregate by every subset of the dimensions, or only at the given ``levels``."""
    all_levels = range(2 ** len(dimensions))
    return grouping_sets(
        df,
        dimensions,
        _levels_to_grouping_sets(dimensions, all_levels, levels),
        measures,
    )


def _levels_to_grouping_sets(
    dimensions: Sequence[str], all_levels: Sequence[int], levels: Collection[int] | None
) -> list[list[str]]:
    if levels is not None and not set(levels) <= set(all_levels):
        raise ValueError(f"the levels are {list(all_levels)}, not {list(levels)}")
    return [
        [name for bit, name in enumerate(reversed(dimensions)) if not level & 2**bit]
        for level in (all_levels if levels is None else levels)
    ]
