"""Pivot DataFrames from long to wide format."""

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallyframe.functions.columns import ColumnOrName, column
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.projection import add_columns_with_barrier

_VALUE_KEY = "pivot_value"
_MEASURE_KEY = "pivot_measure"
_VALUE_INDEX_SCHEMA = pa.schema({"_value": pa.string(), "_place": pa.int32()})


def pivot_static(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: ColumnOrName,
    labels: Mapping[object, str],
    measures: Mapping[str, ColumnOrName],
    *,
    function: Callable[[Column], Column] = F.sum,
    name: str = "{label}_{measure}",
    row_totals: Sequence[Column] = (),
) -> DataFrame:
    """Pivot to one row per group, with an aggregate for each listed pivot value and measure.

    ``labels`` maps the values, which may include None, to their labels in the ``name`` template.
    The schema doesn't depend on the data, and one aggregation replaces the two in Spark's pivot.
    ``row_totals`` are additional aggregates over all rows in the group.
    """
    agg_exprs = [
        function(when(column(pivot_col).eqNullSafe(value), column(measure_col))).alias(
            name.format(label=label, measure=measure)
        )
        for value, label in labels.items()
        for measure, measure_col in measures.items()
    ]
    return df.groupBy(*map(column, keys)).agg(*agg_exprs, *row_totals)


def pivot_dynamic(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    *,
    empty: int | float | None = None,
) -> DataFrame:
    """Pivot pre-aggregated rows into one column per measure and distinct value of ``pivot_col``.

    ``df`` must have one row per combination of ``keys`` and ``pivot_col``; its other columns are
    the measures. It is read twice, so store or checkpoint it. Missing cells default to ``empty``.

    When values differ only in case or punctuation, the most frequent gets the plain column name
    and the others get a suffix. Use :func:`pivot_column_name` to look up a column by its exact
    value.
    """
    value_counts = count_rows(df, [pivot_col], "_cells").orderBy(column(pivot_col))
    value_counts = value_counts.select(column(pivot_col).cast("string"), "_cells")
    labels = _distinct_labels(Counter(dict(value_counts.collect())))
    measures = [name for name in df.columns if name not in (*keys, pivot_col)]
    output_cols = [
        expr(f"_measure_{measure_index}[{value_index}]").alias(
            f"{label}_{measure}", metadata={_VALUE_KEY: value, _MEASURE_KEY: measure}
        )
        for value_index, (value, label) in enumerate(labels.items())
        for measure_index, measure in enumerate(measures)
    ]
    arrays_df = _pivot_to_arrays(df, keys, pivot_col, list(labels), measures, empty)
    return arrays_df.select(*map(column, keys), *output_cols)


def pivot_column_name(
    wide_df: DataFrame, value: str | None, measure: str
) -> str | None:
    """Return the :func:`pivot_dynamic` column name for a stringified value and measure, or None."""
    for field in wide_df.schema:
        if (field.metadata.get(_VALUE_KEY), field.metadata.get(_MEASURE_KEY)) == (
            value,
            measure,
        ):
            return field.name
    return None


def select_pivot_column(
    wide_df: DataFrame, keys: Sequence[str], value: str | None, measure: str
) -> DataFrame:
    """Select the keys and one value's measure from :func:`pivot_dynamic` output; null if absent."""
    name = pivot_column_name(wide_df, value, measure)
    return wide_df.select(
        *map(column, keys), (column(name) if name else lit(None)).alias(measure)
    )


def _pivot_to_arrays(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence[str | None],
    measures: Sequence[str],
    empty: int | float | None,
) -> DataFrame:
    """Return one row per group, with a dense array per measure aligned with ``values``.

    Only populated cells are shuffled, and the plan doesn't grow with the number of values.
    """
    index_table = pa.table([values, range(len(values))], schema=_VALUE_INDEX_SCHEMA)
    index_df = df.sparkSession.createDataFrame(index_table)
    joined_df = df.join(
        index_df, column(pivot_col).cast("string").eqNullSafe(index_df["_value"])
    )
    sparse_cells = sort_array(collect_list(struct("_place", *map(column, measures))))
    grouped_df = joined_df.groupBy(*map(column, keys)).agg(
        sparse_cells.alias("_filled")
    )
    populated_indices = col("_places")

    def to_dense_array(measure: str) -> Column:
        default = lit(empty).cast(df.schema[measure].dataType)

        def left_pad_cell(cell: Column, index: Column) -> Column:
            gap = cell["_place"] - coalesce(
                get(populated_indices, index - 1) + 1, lit(0)
            )
            return array_append(
                array_repeat(default, gap), coalesce(cell[measure], default)
            )

        trailing_padding = array_repeat(
            default, len(values) - 1 - array_max(populated_indices)
        )
        return concat(flatten(transform("_filled", left_pad_cell)), trailing_padding)

    array_cols = {
        f"_measure_{i}": to_dense_array(measure) for i, measure in enumerate(measures)
    }
    return add_columns_with_barrier(
        add_columns_with_barrier(grouped_df, {"_places": col("_filled._place")}),
        array_cols,
    )


def _distinct_labels(value_counts: Counter[str | None]) -> dict[str | None, str]:
    """Map values to readable labels that are case-insensitively unique, as column names require."""
    labels, label_counts = {}, Counter()
    for value, _ in value_counts.most_common():
        label = "null" if value is None else re.sub(r"[^\w-]+", "_", value)
        normalized = label.upper().casefold()
        label_counts[normalized] += 1
        labels[value] = (
            label
            if label_counts[normalized] == 1
            else f"{label}~{label_counts[normalized]}"
        )
    return {value: labels[value] for value in value_counts}
