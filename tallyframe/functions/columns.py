"""Helpers for referencing columns and combining predicates."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, count, lit, transform

ColumnOrName = Column | str


def quote_name(name: str) -> str:
    """Quote a SQL identifier so that spaces, dashes, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column; return an existing Column unchanged."""
    return col(quote_name(value)) if isinstance(value, str) else value


def row_count() -> Column:
    """Return an aggregate that counts all rows, including those with nulls."""
    return count(lit(1))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating an expensive ``value`` only once even if reused."""
    return transform(array(value), function)[0]
