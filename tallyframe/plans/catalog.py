"""Registry of named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyframe.plans import (
    cleaning,
    columns,
    dates,
    filters,
    grouping,
    landed_files,
    layout,
    learning,
    messages,
    nested,
    network,
    ordering,
    pivots,
    profiles,
    rankings,
    rowsets,
    statistics,
    streams,
    subtotals,
    text,
    trade,
)

_QUERY_MODULES = (
    landed_files,
    columns,
    filters,
    rowsets,
    ordering,
    layout,
    text,
    dates,
    cleaning,
    nested,
    messages,
    profiles,
    statistics,
    grouping,
    rankings,
    subtotals,
    pivots,
    trade,
    streams,
    network,
    learning,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
