"""Row filters. Rows for which a condition evaluates to null are always dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyframe.functions.columns import all_of, column
from tallyframe.operators.projection import Expression, expression, typed_literal


def filter_rows(df: DataFrame, *conditions: Expression) -> DataFrame:
    """Return rows matching all conditions: SQL expressions, Columns or boolean column names."""
    return df.filter(all_of(expression(df, condition) for condition in conditions))


def filter_negated(df: DataFrame, condition: Expression) -> DataFrame:
    """Return rows where the condition is false, excluding those where it is null."""
    return df.filter(~expression(df, condition))


def flag_and_filter(df: DataFrame, name: str, condition: Expression) -> DataFrame:
    """Add the condition as a boolean column and return the rows where it is true."""
    return df.withColumn(name, expression(df, condition)).filter(column(name))


def filter_by_values(
    df: DataFrame, name: str, values: Sequence[object], *, others: bool = False
) -> DataFrame:
    """Return rows whose column is in ``values``, or not in ``values`` if ``others`` is set.

    Values are cast to the column's type, so a number can safely be matched to a string column.
    """
    is_in_values = column(name).isin(
        [typed_literal(df, name, value) for value in values]
    )
    return df.filter(~is_in_values if others else is_in_values)


def filter_greater_than(df: DataFrame, name: str, threshold: object) -> DataFrame:
    """Return rows strictly above ``threshold``, cast to the column's type (e.g. string to date)."""
    return df.filter(column(name) > typed_literal(df, name, threshold))
