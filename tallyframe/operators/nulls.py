"""Drop, fill and replace missing values (null, or NaN in floating-point columns)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import DoubleType, FloatType

from tallyframe.functions.columns import all_of, any_of, column
from tallyframe.operators.projection import resolve_names, typed_literal


def drop_missing(
    df: DataFrame, how: str = "any", names: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows where ``any`` or ``all`` of the given columns (all by default) are missing.

    Unlike the predicate used by ``DataFrame.dropna``, this one is pushed down to Parquet scans.
    """
    if how not in ("any", "all"):
        raise ValueError(f"how must be 'any' or 'all', not {how!r}")
    presence_checks = [
        _is_present(df, name) for name in resolve_names(df, names or df.columns)
    ]
    return df.filter(
        all_of(presence_checks) if how == "any" else any_of(presence_checks)
    )


def filter_missing(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return rows missing any of the given columns, the complement of :func:`drop_missing`."""
    presence_checks = [
        _is_present(df, name) for name in resolve_names(df, names or df.columns)
    ]
    return df.filter(~all_of(presence_checks))


def fill_each(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill missing values using a mapping from column name to fill value.

    Each value is cast to its column's type, so no column is skipped due to a type mismatch.
    """
    filled_cols = {
        name: when(_is_present(df, name), column(name)).otherwise(
            typed_literal(df, name, value)
        )
        for name, value in zip(resolve_names(df, values), values.values())
    }
    return df.withColumns(filled_cols)


def fill_missing(df: DataFrame, value: object, names: Sequence[str]) -> DataFrame:
    """Fill missing values in the given columns with a single value."""
    return fill_each(df, dict.fromkeys(names, value))


def replace_values(
    df: DataFrame, replacements: Mapping, names: Sequence[str]
) -> DataFrame:
    """Replace exact matches in the given columns. Replacements don't chain and may be None."""

    def apply_replacements(name: str) -> Column:
        value = column(name)
        for old, new in replacements.items():
            new = None if new is None else typed_literal(df, name, new)
            value = when(column(name) == typed_literal(df, name, old), new).otherwise(
                value
            )
        return value

    return df.withColumns(
        {name: apply_replacements(name) for name in resolve_names(df, names)}
    )


def _is_present(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return column(name).isNotNull() & ~isnan(column(name))
    return column(name).isNotNull()
