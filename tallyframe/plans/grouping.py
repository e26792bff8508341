"""Queries for global and grouped aggregations."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.numbers import finite_or_null
from tallyframe.operators.aggregates import Statistics, aggregate, first_and_last
from tallyframe.plans.sql_fragments import (
    DATED_HISTORY,
    LINE_REVENUE,
    overall_totals_sql,
    yearly_metrics_sql,
)
from tallyframe.reports import flights, sales
from tallyframe.sources.tables import read_table

PRODUCT_STATISTICS = {"quantity": ["count", "sum", "avg"], "unit_price": ["min", "max"]}


def history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales history's line and stock code counts, and quantity sums, min and max."""
    return sales.overall_totals(read_table(spark, data_dir, "invoice_lines"))


HISTORY_TOTALS_SQL = overall_totals_sql("invoice_lines")


def flight_yearly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly route, country and rare-route metrics from the typed flight records."""
    return flights.yearly_figures(read_table(spark, data_dir, "flight_counts"))


FLIGHT_YEARLY_FIGURES_SQL = yearly_metrics_sql("flight_counts")


def first_last_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock codes of the first and last daily invoice lines.

    Lines are ordered by ``line_id``, so the result doesn't depend on scan order.
    """
    return first_and_last(
        read_table(spark, data_dir, "day_lines"), "stock_code", by="line_id"
    )


FIRST_LAST_STOCK_CODE_SQL = """
SELECT min(line_id) AS first_line_id, first(stock_code ORDER BY line_id) AS first_stock_code,
    max(line_id) AS last_line_id, last(stock_code ORDER BY line_id) AS last_stock_code
FROM day_lines
"""


def invoice_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per invoice and customer.

    Each invoice should have one customer, so multiple rows for an invoice indicate bad data.
    """
    return sales.invoice_line_counts(read_table(spark, data_dir, "invoice_lines"))


INVOICE_CUSTOMER_COUNTS_SQL = """
SELECT invoice_no, customer_id, count(*) AS line_count FROM invoice_lines GROUP BY ALL
"""


def invoice_quantity_stats(
    spark: SparkSession, data_dir: str, *, statistics: Statistics | None = None
) -> DataFrame:
    """Compute the count, mean and population standard deviation of quantity per invoice.

    Override ``statistics`` with SQL expressions or a mapping of columns to aggregate functions.
    """
    return sales.invoice_statistics(
        read_table(spark, data_dir, "invoice_lines"), statistics
    )


INVOICE_QUANTITY_STATS_SQL = """
SELECT invoice_no, count(quantity) AS quantity_count, avg(quantity) AS avg_quantity,
    stddev_pop(quantity) AS quantity_deviation
FROM invoice_lines GROUP BY invoice_no
"""


def product_statistics(
    spark: SparkSession, data_dir: str, *, statistics: Statistics = PRODUCT_STATISTICS
) -> DataFrame:
    """Compute quantity and price ``statistics`` per product, ignoring non-finite prices."""
    history = read_table(spark, data_dir, "invoice_lines")
    cleaned = history.withColumn("unit_price", finite_or_null("unit_price"))
    return aggregate(cleaned, ["stock_code"], statistics)


PRODUCT_STATISTICS_SQL = """
SELECT stock_code, count(quantity) AS quantity_count, sum(quantity)::BIGINT AS quantity_sum,
    avg(quantity) AS quantity_avg,
    min(unit_price) FILTER (isfinite(unit_price)) AS unit_price_min,
    max(unit_price) FILTER (isfinite(unit_price)) AS unit_price_max
FROM invoice_lines GROUP BY stock_code
"""


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's activity period, invoices, cancellations, products and revenue.

    Revenue is summed exactly from prices rounded to cents, net of cancellations. Undated lines
    count toward every metric except the activity period. Guests (null customer ID) are excluded.
    """
    return sales.customer_summaries(read_table(spark, data_dir, "invoice_lines"))


CUSTOMER_PROFILES_SQL = f"""
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*) AS line_count,
    count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT invoice_no) FILTER (invoice_no LIKE 'C%') AS cancellations,
    count(DISTINCT stock_code) AS products,
    coalesce(sum({LINE_REVENUE}), 0) AS revenue
FROM {DATED_HISTORY} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
