"""Measure data drift between new batches and a historical baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType

from tallyframe.functions.columns import column
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.joins import lookup_join


def compute_drift(
    df: DataFrame, history: DataFrame, batch_col: str, names: Sequence[str]
) -> DataFrame:
    """Return drift metrics against ``history``, with one row per batch and column in ``names``.

    ``distance`` is the total variation distance: one minus the overlap of the two distributions.
    Null and NaN count as values, and -0.0 equals 0.0. If the history is empty, metrics that
    require it are null. Only value counts are shuffled, and a batch is never joined to values it
    doesn't contain.
    """
    totals = history.agg(
        count("*"), *[count_if(column(name).isNull()) for name in names]
    )
    history_count, *history_null_counts = totals.first()
    null_count_map = map_from_arrays(lit(list(names)), lit(history_null_counts))
    history_size = lit(history_count or None).cast("double")

    df = df.withColumn("_batch", struct(column(batch_col)))
    counts = _value_counts(df, names, ["_batch"], "lines")
    counts_with_size = lookup_join(counts, count_rows(df, ["_batch"]), ["_batch"])
    joined_df = counts_with_size.join(
        _value_counts(history, names, [], "known"), "cell", "left"
    )

    value_count = col("lines")
    batch_size = col("line_count")
    is_null = isnull("cell.value")
    is_new = ~is_null & isnull("known")
    excess = greatest(
        value_count / batch_size - zeroifnull("known") / history_size, lit(0.0)
    )
    return joined_df.groupBy(
        col("_batch")[batch_col].alias(batch_col), "cell.column_name", batch_size
    ).agg(
        (F.sum(value_count * is_null.cast("int")) / batch_size).alias("null_share"),
        F.max(null_count_map[col("cell.column_name")] / history_size).alias(
            "history_null_share"
        ),
        count_if(is_new).alias("new_values"),
        F.sum(value_count * is_new.cast("int")).alias("new_lines"),
        when(history_size > 0, least(F.sum(excess), lit(1.0))).alias("distance"),
    )


def _value_counts(
    df: DataFrame, names: Sequence[str], keys: list[str], count_col: str
) -> DataFrame:
    """Count rows per ``keys`` and ``cell``, a struct of column name and value cast to string."""

    def build_cell(name: str) -> Column:
        value = column(name)
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            value = when(value == 0, 0.0).otherwise(value)
        return struct(
            lit(name).alias("column_name"), value.cast("string").alias("value")
        )

    unpivoted_df = df.select(*keys, inline(array(*map(build_cell, names))))
    counts = count_rows(unpivoted_df, unpivoted_df.columns, count_col)
    return counts.select(*keys, struct("column_name", "value").alias("cell"), count_col)
