"""Retail business rules, defined as expressions over invoice line columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff

from tallyframe.functions.numbers import is_finite, to_cents
from tallyframe.functions.text import extract_first_keyword
from tallyframe.functions.times import MONTH_FIRST_TIME, format_year_month, parse_time

# Color keywords to match in product descriptions.
COLORS = ("BLACK", "WHITE", "RED", "GREEN", "BLUE")
# Stock code for postage, and the price threshold above which it is considered expensive.
POSTAGE_CODE = "DOT"
EXPENSIVE_POSTAGE_PRICE = 600
# Placeholders for null and empty descriptions, respectively.
MISSING_DESCRIPTION = "No Value"
EMPTY_DESCRIPTION = "UNKNOWN"
# Maps JSON message keys to invoice line columns.
MESSAGE_KEYS = {"InvoiceNo": "invoice_no", "Description": "description"}
# SQL expression for the derived real_quantity column of prepared lines.
REAL_QUANTITY_FORMULA = "power(quantity * unit_price, 2) + 5"


def parse_invoice_time() -> Column:
    """Parse the history data's ``invoice_date`` as a timestamp; null if missing or invalid."""
    return parse_time("invoice_date", MONTH_FIRST_TIME)


def parse_invoice_date() -> Column:
    """Return the date part of :func:`parse_invoice_time`."""
    return parse_invoice_time().cast("date")


def parse_invoice_month() -> Column:
    """Return :func:`parse_invoice_time` formatted as ``yyyy-MM``."""
    return format_year_month(parse_invoice_time())


def days_late() -> Column:
    """Return the days from invoice to delivery (``file_day``); null if the invoice time is null."""
    return datediff("file_day", col("invoice_time").cast("date"))


def description_color() -> Column:
    """Extract the first color in the description, or an empty string if there is none."""
    return extract_first_keyword("description", COLORS)


def is_expensive_postage(
    codes: Sequence[str] = (POSTAGE_CODE,),
    price_threshold: float = EXPENSIVE_POSTAGE_PRICE,
) -> Column:
    """Check for a postage code with either a price above the threshold or a POSTAGE description."""
    matches_price_or_description = (col("unit_price") > price_threshold) | col(
        "description"
    ).contains("POSTAGE")
    return col("stock_code").isin(*codes) & matches_price_or_description


def has_invoice_or_stock_code() -> Column:
    """Check whether a line has an invoice number or a stock code."""
    return col("invoice_no").isNotNull() | col("stock_code").isNotNull()


def is_cancellation() -> Column:
    """Check whether a line is a cancellation (its invoice number starts with C)."""
    return col("invoice_no").startswith("C")


def is_paid_purchase() -> Column:
    """Check whether a line has a positive quantity and a positive, finite price."""
    return (col("quantity") > 0) & (col("unit_price") > 0) & is_finite("unit_price")


def line_revenue() -> Column:
    """Multiply the quantity by the unit price rounded to cents, returning an exact decimal."""
    return col("quantity") * to_cents("unit_price")
