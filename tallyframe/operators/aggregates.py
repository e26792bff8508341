"""Grouped aggregations. Null keys form their own group; no keys means a global aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from tallyframe.functions.columns import all_of, column, row_count
from tallyframe.operators.projection import Expression, expression, resolve_names

Statistics = Sequence[Expression] | Mapping[str, str | Sequence[str]]


def aggregate(df: DataFrame, keys: Sequence[str], statistics: Statistics) -> DataFrame:
    """Compute statistics per group.

    ``statistics`` is a list of Columns and SQL expressions such as ``"avg(quantity) AS mean"``, or
    a mapping such as ``{"quantity": ["avg", "max"]}``, which yields columns like ``quantity_avg``.
    """
    if isinstance(statistics, Mapping):
        agg_exprs = [
            call_function(function, column(name)).alias(f"{name}_{function}")
            for name, functions in zip(
                resolve_names(df, statistics), statistics.values()
            )
            for function in ([functions] if isinstance(functions, str) else functions)
        ]
    else:
        agg_exprs = [expression(df, statistic) for statistic in statistics]
    if not agg_exprs:
        raise ValueError("give at least one statistic")
    return df.groupBy(*map(column, keys)).agg(*agg_exprs)


def count_rows(
    df: DataFrame, keys: Sequence[str] = (), name: str = "line_count"
) -> DataFrame:
    """Count the rows in each group."""
    return aggregate(df, keys, [row_count().alias(name)])


def count_distinct(df: DataFrame, name: str) -> DataFrame:
    """Return one row of exact counts for the DataFrame and one of its columns.

    The output has ``row_count``, the column's ``value_count`` and ``distinct_values``,
    ``distinct_rows`` (nulls compare equal) and ``distinct_complete_rows`` (those without nulls).
    The data is shuffled once, whereas multiple ``count(DISTINCT)`` calls would each add a copy.
    """
    is_complete = all_of(column(col_name).isNotNull() for col_name in df.columns)
    value_counts = (
        count_rows(df, df.columns, "_copies")
        .groupBy(column(name).alias("_value"))
        .agg(
            F.sum("_copies").alias("rows"),
            row_count().alias("different"),
            count_if(is_complete).alias("complete"),
        )
    )
    return value_counts.agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(col("_value").isNotNull(), col("rows"))).alias("value_count"),
        count("_value").alias("distinct_values"),
        F.sum("different").alias("distinct_rows"),
        F.sum("complete").alias("distinct_complete_rows"),
    ).fillna(0)


def estimate_distinct(
    df: DataFrame,
    name: str,
    keys: Sequence[str] = (),
    *,
    relative_deviation: float = 0.05,
) -> DataFrame:
    """Return a column's exact ``value_count`` and its sketch-based ``estimated_distinct`` count.

    ``relative_deviation`` is a standard deviation, not a bound: expect up to three times as much.
    """
    estimate = approx_count_distinct(column(name), relative_deviation)
    statistics = [
        count(column(name)).alias("value_count"),
        estimate.alias("estimated_distinct"),
    ]
    return aggregate(df, keys, statistics)


def first_and_last(
    df: DataFrame, name: str, by: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``by`` and ``name`` from the rows with the minimum and maximum ``by`` in each group.

    Unlike Spark's ``first`` and ``last``, this is deterministic as long as ``by`` is unique.
    """
    value_col, order_col = column(name), column(by)
    statistics = [
        F.min(order_col).alias(f"first_{by}"),
        min_by(value_col, order_col).alias(f"first_{name}"),
        F.max(order_col).alias(f"last_{by}"),
        max_by(value_col, order_col).alias(f"last_{name}"),
    ]
    return aggregate(df, keys, statistics)


def collect_value_counts(
    df: DataFrame, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Collect a categorical column's sorted distinct non-null ``values`` and their ``occurrences``.

    This covers both ``collect_set`` and ``collect_list``, but the result scales with the column's
    cardinality instead of the row count.
    """
    counts = count_rows(df.filter(column(name).isNotNull()), [*keys, name], "_rows")
    pairs = sort_array(collect_list(struct(column(name), "_rows")))
    array_cols = [pairs[name].alias("values"), pairs["_rows"].alias("occurrences")]
    return aggregate(counts, keys, array_cols)
