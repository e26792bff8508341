"""Queries that filter rows. All predicates are pushed down to the Parquet scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.retail import POSTAGE_CODE, is_expensive_postage
from tallyframe.operators.filters import (
    flag_and_filter,
    filter_negated,
    filter_by_values,
)
from tallyframe.reports import flights
from tallyframe.sources.tables import read_table

# Default invoice number for lookups.
FIRST_INVOICE = "536365"


def rare_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    below: int = flights.RARE_BELOW,
    excluded_origin: str = flights.EXCLUDED_ORIGIN,
) -> DataFrame:
    """Return records with fewer than ``below`` flights, except those from ``excluded_origin``.

    Records with a null count or origin don't satisfy the predicate and are dropped.
    """
    records = read_table(spark, data_dir, "flight_counts")
    return flights.rare_records(records, below, excluded_origin)


RARE_ROUTES_SQL = """
SELECT * FROM flight_counts WHERE flight_count < 2 AND origin_country_name <> 'Croatia'
"""


def invoice_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    invoice_no: str = FIRST_INVOICE,
    others: bool = False,
) -> DataFrame:
    """Return the daily lines for one invoice, or for all other invoices if ``others`` is set.

    Invoice numbers are strings, so the cancellation ``C536365`` is distinct from ``536365``.
    """
    lines = read_table(spark, data_dir, "day_lines")
    return filter_by_values(lines, "invoice_no", [invoice_no], others=others)


INVOICE_LOOKUP_SQL = "SELECT * FROM day_lines WHERE invoice_no = '536365'"


def other_invoice_lines(
    spark: SparkSession, data_dir: str, *, invoice_no: str = FIRST_INVOICE
) -> DataFrame:
    """Return the daily lines with a non-null invoice number other than ``invoice_no``."""
    return invoice_lookup(spark, data_dir, invoice_no=invoice_no, others=True)


OTHER_INVOICE_LINES_SQL = "SELECT * FROM day_lines WHERE invoice_no <> '536365'"


def expensive_postage_lines(
    spark: SparkSession, data_dir: str, *, codes: Sequence[str] = (POSTAGE_CODE,)
) -> DataFrame:
    """Return lines with a postage stock code and either a high price or a postage description.

    A line with a null price can still match on its description.
    """
    lines = read_table(spark, data_dir, "day_lines")
    lines = lines.select(
        "line_id", "invoice_no", "stock_code", "description", "unit_price"
    )
    return flag_and_filter(lines, "is_expensive", is_expensive_postage(codes))


EXPENSIVE_POSTAGE_LINES_SQL = """
SELECT line_id, invoice_no, stock_code, description, unit_price, true AS is_expensive
FROM day_lines WHERE stock_code = 'DOT' AND (unit_price > 600 OR contains(description, 'POSTAGE'))
"""


def high_price_lines(
    spark: SparkSession, data_dir: str, *, ceiling: float = 250
) -> DataFrame:
    """Return lines priced above ``ceiling``, excluding those with a null price."""
    lines = read_table(spark, data_dir, "day_lines").select(
        "line_id", "description", "unit_price"
    )
    return filter_negated(lines, col("unit_price") <= ceiling)


HIGH_PRICE_LINES_SQL = """
SELECT line_id, description, unit_price FROM day_lines WHERE NOT unit_price <= 250
"""
