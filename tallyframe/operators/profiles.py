"""Data profiling reports with one row per input column."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tallyframe.functions.columns import column
from tallyframe.functions.numbers import finite_or_null
from tallyframe.functions.statistics import sample_deviation
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.rowsets import union_by_name, union_labelled


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's ``position``, ``data_type``, ``nullable`` flag and ``null_count``."""
    metrics = {
        field.name: [
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.nullable).alias("nullable"),
            count_if(column(field.name).isNull()).alias("null_count"),
        ]
        for position, field in enumerate(df.schema, start=1)
    }
    return _aggregate_per_column(df, metrics)


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's count, mean, stddev, min and max as typed values rather than strings.

    Non-finite numbers are ignored. Metrics that don't apply to a column's type are null.
    """
    # String min/max disables Spark's code generation, so aggregate string columns separately.
    string_fields = [
        field for field in df.schema if isinstance(field.dataType, StringType)
    ]
    other_fields = [field for field in df.schema if field not in string_fields]
    return union_by_name(
        _aggregate_per_column(df, {field.name: _summary(field) for field in fields})
        for fields in (other_fields, string_fields)
        if fields
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row, null, blank, space-padded and distinct counts for each column.

    Each column is scanned and grouped by value separately, which amounts to one full scan of a
    columnar source. Materialize any other input first.
    """
    profiles = {field.name: _profile_column(df, field) for field in df.schema}
    return union_labelled(profiles, "column_name").fillna(0)


def _aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, list[Column]]
) -> DataFrame:
    structs = [
        struct(lit(name).alias("column_name"), *exprs)
        for name, exprs in metrics.items()
    ]
    return df.agg(array(*structs).alias("columns")).select(inline("columns"))


def _summary(field: StructField) -> list[Column]:
    is_numeric = isinstance(field.dataType, NumericType)
    is_string = isinstance(field.dataType, StringType)
    value = finite_or_null(field.name) if is_numeric else column(field.name)

    def aggregate_numeric(agg_fn) -> Column:
        return (agg_fn(value) if is_numeric else lit(None)).cast("double")

    def aggregate_string(agg_fn) -> Column:
        return (agg_fn(value) if is_string else lit(None)).cast("string")

    return [
        count(value).alias("filled"),
        aggregate_numeric(avg).alias("mean"),
        aggregate_numeric(sample_deviation).alias("deviation"),
        aggregate_numeric(F.min).alias("min_number"),
        aggregate_numeric(F.max).alias("max_number"),
        aggregate_string(F.min).alias("min_text"),
        aggregate_string(F.max).alias("max_text"),
    ]


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value = column(field.name)
    value_count = col("_rows")
    is_blank = is_padded = lit(False)
    if isinstance(field.dataType, StringType):
        is_blank = trim(value) == ""
        is_padded = ~is_blank & (value.startswith(" ") | value.endswith(" "))
    return count_rows(df, [field.name], "_rows").agg(
        F.sum(value_count).alias("line_count"),
        F.sum(when(value.isNull(), value_count)).alias("null_count"),
        F.sum(when(is_blank, value_count)).alias("blank_count"),
        F.sum(when(is_padded, value_count)).alias("padded_count"),
        count(value).alias("distinct_count"),
    )
