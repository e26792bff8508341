"""Numeric parsing and rounding expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, rint, signum, substring_index, when

from tallyframe.functions.columns import ColumnOrName, column

_INTEGER = "[+-]?[0-9]++"
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_integer_text(text: ColumnOrName) -> Column:
    """Check whether a string is an optional sign followed by ASCII digits, with no length limit."""
    return column(text).rlike(rf"\A{_INTEGER}\z")


def is_number_text(text: ColumnOrName) -> Column:
    """Check whether a string is a decimal number with an optional exponent."""
    return column(text).rlike(_DECIMAL_NUMBER)


def parse_integer(
    text: ColumnOrName,
    data_type: str = "bigint",
    *,
    allow_padding: bool = False,
    allow_point_zero: bool = False,
) -> Column:
    """Parse an optional sign and ASCII digits as ``data_type``; null if invalid or out of range.

    ``allow_padding`` accepts leading and trailing ASCII whitespace. ``allow_point_zero`` accepts
    the ``.0`` suffix that spreadsheets append to IDs.
    """
    text = column(text)
    padding = r"\s*+" if allow_padding else ""
    suffix = r"(?:\.0)?" if allow_point_zero else ""
    digits = substring_index(text, ".", 1) if allow_point_zero else text
    is_valid = text.rlike(rf"\A{padding}{_INTEGER}{suffix}{padding}\z")
    return when(is_valid, digits.try_cast(data_type))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal as a double. Unlike a cast, return null for ``NaN``, ``1d`` or padding."""
    return when(is_number_text(text), column(text).try_cast("double"))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    number = column(number)
    return (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(number), column(number))


def round_half_up(number: ColumnOrName, decimals: int = 0) -> Column:
    """Round a double, with ties rounded away from zero (HALF_UP)."""
    number = column(number)
    if decimals:
        return F.round(number, decimals)
    nearest = round_half_even(number)
    is_tie = F.abs(number - nearest) == 0.5
    return when(is_tie, number + signum(number) / 2).otherwise(nearest)


def round_half_even(number: ColumnOrName, decimals: int = 0) -> Column:
    """Round a double, with ties rounded to even (banker's rounding)."""
    if decimals:
        return bround(column(number), decimals)
    # Rounding to an integer can skip bround's decimal string conversion. Adding 0 normalizes -0.
    return rint(column(number)) + 0.0


def to_cents(price: ColumnOrName) -> Column:
    """Cast a price to a two-place decimal so sums are order-independent; null if not finite."""
    return finite_or_null(price).cast("decimal(38,2)")
