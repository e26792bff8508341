"""Helpers for adding columns that handle arbitrary column names, nulls and duplicate rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline_outer, lit, struct

from tallyframe.functions.columns import ColumnOrName, column
from tallyframe.operators.joins import Lookup

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(column(text), lit(""))


def utf8_bytes(text: ColumnOrName) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    A generator expression ensures the struct is evaluated once, however its fields are used.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        *map(column, _exclude_names(df.columns, field_names)),
        inline_outer(array(struct_col)),
    )


def join_lookup(
    df: DataFrame,
    lookup_table: DataFrame | Lookup,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_table`` on ``join_keys``, which maps its key columns to expressions on ``df``.

    Lookup columns replace input columns with the same names, and the join keys are not added.
    Null keys never match, except as struct fields. The lookup is broadcast if its measured size
    is small enough; otherwise both sides are shuffled and skewed keys are salted.
    """
    lookup = lookup_table if isinstance(lookup_table, Lookup) else Lookup(lookup_table)
    packed_df = df.select(
        struct(*map(column, df.columns)).alias("_row"),
        *[value.alias(name) for name, value in join_keys.items()],
    )
    joined_df = lookup.join(packed_df, list(join_keys), how)
    lookup_columns = _exclude_names(joined_df.columns, ["_row", *join_keys])
    input_columns = [
        col("_row")[name].alias(name)
        for name in _exclude_names(df.columns, lookup_columns)
    ]
    return joined_df.select(*input_columns, *map(column, lookup_columns))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column in ``df``."""
    return (
        name
        if _exclude_names([name], df.columns)
        else unique_column_name(df, f"{name}_")
    )


def _exclude_names(names: list[str], excluded: list[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]
