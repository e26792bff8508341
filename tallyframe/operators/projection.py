"""Select, add, rename, drop and cast columns.

Spark silently ignores unknown columns on rename or drop; these operators raise an error instead.
"""

from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    inline_outer,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

from tallyframe.functions.columns import column
from tallyframe.session import scoped_settings

Expression = Column | str


def resolve_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve column names against the schema, preferring exact over case-insensitive matches."""
    resolved, columns = [], df.columns
    for name in names:
        matches = (
            [name]
            if name in columns
            else [c for c in columns if c.lower() == name.lower()]
        )
        if len(matches) != 1:
            reason = "ambiguous" if matches else "unknown"
            raise ValueError(f"{reason} column {name!r}; the table has {columns}")
        resolved.append(matches[0])
    return resolved


def expression(df: DataFrame, expr: Expression) -> Column:
    """Convert a column name (no quoting needed), SQL expression or Column to a Column."""
    if not isinstance(expr, str):
        return expr
    is_column_name = expr.lower() in (name.lower() for name in df.columns)
    return column(expr) if is_column_name else F.expr(expr)


def typed_literal(df: DataFrame, name: str, value: object) -> Column:
    """Cast ``value`` to the named column's type; an invalid cast fails the job when evaluated.

    By default Spark casts the column instead, which prevents filter pushdown and fails on the
    first row that can't be cast. A cast that would lose precision or the time of day is also
    treated as invalid.
    """
    data_type = df.schema[resolve_names(df, [name])[0]].dataType
    error_message = (
        f"{value!r} doesn't fit column {name} of type {data_type.simpleString()}"
    )
    literal = lit(value).try_cast(data_type)
    if isinstance(data_type, (IntegralType, DecimalType, DateType)):
        wider_type = "timestamp_ntz" if isinstance(data_type, DateType) else "double"
        literal = when(
            literal.cast(wider_type) == lit(value).try_cast(wider_type), literal
        )
    return coalesce(literal, raise_error(error_message))


def project(df: DataFrame, *exprs: Expression, exact_case: bool = False) -> DataFrame:
    """Select any mix of column names, SQL expressions and Columns.

    Names are case-insensitive unless ``exact_case`` is set, which affects only this call.
    """
    with _case_sensitivity_scope(df, exact_case):
        return df.select(*[expression(df, expr) for expr in exprs])


def add_columns(
    df: DataFrame, exprs: Mapping[str, Expression], *, exact_case: bool = False
) -> DataFrame:
    """Add or replace columns, evaluating all of them against the input row in one projection."""
    with _case_sensitivity_scope(df, exact_case):
        return df.withColumns(
            {name: expression(df, expr) for name, expr in exprs.items()}
        )


def add_columns_with_barrier(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Spark normally pushes a filter on a derived column below the projection, inlining the whole
    expression at every reference. Generator output is never inlined, so it acts as an optimizer
    barrier.
    """
    struct_col = struct(*[expr.alias(name) for name, expr in exprs.items()])
    passthrough_cols = [column(name) for name in df.columns if name not in exprs]
    return df.select(*passthrough_cols, inline_outer(array(struct_col)))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that two names can be swapped."""
    rename_map = dict(zip(resolve_names(df, new_names), new_names.values()))
    names = [rename_map.get(name, name) for name in df.columns]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"renaming would repeat a name: {names}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop one or more columns."""
    if not names:
        raise ValueError(
            "name the columns to drop; rows with nulls are dropped by drop_missing"
        )
    return df.drop(*resolve_names(df, names))


def cast_columns(
    df: DataFrame, types: Mapping[str, DataType | str], *, tolerant: bool = False
) -> DataFrame:
    """Cast columns to the given types. If ``tolerant``, values that can't be cast become null."""
    cast_exprs = {
        name: (
            column(name).try_cast(data_type)
            if tolerant
            else column(name).cast(data_type)
        )
        for name, data_type in zip(resolve_names(df, types), types.values())
    }
    return df.withColumns(cast_exprs)


def _case_sensitivity_scope(df: DataFrame, exact_case: bool) -> AbstractContextManager:
    if not exact_case:
        return nullcontext()
    return scoped_settings(df.sparkSession, {"spark.sql.caseSensitive": "true"})
