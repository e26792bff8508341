"""Sort keys with explicit direction and null ordering.

Use these instead of strings such as ``"count desc"``, which Spark parses as a column aliased to
``desc`` and sorts ascending.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from tallyframe.functions.columns import column


@dataclass(frozen=True)
class SortKey:
    """A sort column with its direction and null ordering."""

    name: str
    descending: bool
    nulls_first: bool


def ascending(name: str, *, nulls_first: bool = True) -> SortKey:
    """Create an ascending sort key."""
    return SortKey(name, False, nulls_first)


def descending(name: str, *, nulls_first: bool = False) -> SortKey:
    """Create a descending sort key."""
    return SortKey(name, True, nulls_first)


def to_sort_columns(sort_keys: Sequence[SortKey]) -> list[Column]:
    """Convert sort keys to column expressions for ``orderBy``."""
    return [_to_sort_column(key) for key in sort_keys]


def sorts_after(sort_keys: Sequence[SortKey], boundary: Column) -> Column:
    """Check whether the row sorts strictly after ``boundary``, a struct of the sort columns."""
    is_after = lit(False)
    for key in reversed(sort_keys):
        value = column(key.name)
        boundary_value = boundary[key.name]
        after_by_value = (
            value < boundary_value if key.descending else value > boundary_value
        )
        null_side, non_null_side = (
            (boundary_value, value) if key.nulls_first else (value, boundary_value)
        )
        after_by_null = null_side.isNull() & non_null_side.isNotNull()
        is_after = coalesce(after_by_value, after_by_null) | (
            value.eqNullSafe(boundary_value) & is_after
        )
    return is_after


def _to_sort_column(key: SortKey) -> Column:
    value = column(key.name)
    if key.descending:
        return value.desc_nulls_first() if key.nulls_first else value.desc_nulls_last()
    return value.asc_nulls_first() if key.nulls_first else value.asc_nulls_last()
