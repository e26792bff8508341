"""Queries that compute subtotals with grouping sets, rollups and cubes."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.retail import parse_invoice_month
from tallyframe.functions.sort_keys import ascending, descending
from tallyframe.operators import subtotals
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.nulls import drop_missing
from tallyframe.operators.ordering import sort_rows
from tallyframe.plans.sql_fragments import DATED_HISTORY
from tallyframe.reports import sales
from tallyframe.sources.tables import read_table


def _daily_totals_sql(grouping: str) -> str:
    return f"""
    SELECT grouping(day, country)::INT AS level, day, country,
        sum(quantity)::BIGINT AS total_quantity
    FROM {DATED_HISTORY} GROUP BY {grouping} (day, country)"""


def customer_stock_grouping_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    groupings: Collection[Sequence[str]] = (("customer_id", "stock_code"), ()),
) -> DataFrame:
    """Sum quantities for each grouping set; by default per customer and product, and overall.

    Rows are sorted by customer and then stock code, both descending.
    """
    grouping_columns = [name for grouping in groupings for name in grouping]
    dimensions = list(dict.fromkeys(["customer_id", "stock_code", *grouping_columns]))
    history = read_table(spark, data_dir, "invoice_lines")
    measures = {"total_quantity": subtotals.total("quantity")}
    totals = subtotals.grouping_sets(history, dimensions, groupings, measures)
    return sort_rows(totals, [*map(descending, dimensions), ascending(subtotals.LEVEL)])


CUSTOMER_STOCK_GROUPING_SETS_SQL = """
SELECT grouping(customer_id, stock_code)::INT AS level, customer_id, stock_code,
    sum(quantity)::BIGINT AS total_quantity
FROM invoice_lines GROUP BY GROUPING SETS ((customer_id, stock_code), ())
"""


def daily_country_rollup(
    spark: SparkSession, data_dir: str, *, levels: Collection[int] | None = None
) -> DataFrame:
    """Roll up quantities by day and country, with daily subtotals and a grand total.

    ``levels=[1]`` returns only the daily subtotals, and ``levels=[3]`` only the grand total.
    """
    history = read_table(spark, data_dir, "invoice_lines")
    return sales.daily_rollup(sales.daily_sums(history), levels)


DAILY_COUNTRY_ROLLUP_SQL = _daily_totals_sql("ROLLUP")


def daily_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the rollup's daily subtotals and grand total, not null-country detail rows."""
    return daily_country_rollup(spark, data_dir, levels=[1, 3]).drop("country")


DAILY_SUBTOTALS_SQL = f"""
SELECT * EXCLUDE (country) FROM ({DAILY_COUNTRY_ROLLUP_SQL}) WHERE level > 0
"""


def daily_country_cube(
    spark: SparkSession, data_dir: str, *, levels: Collection[int] | None = None
) -> DataFrame:
    """Compute a cube of total quantities over day and country.

    ``level`` is 0 for a day and country, 1 for a day, 2 for a country and 3 for the grand total.
    Only ``level`` distinguishes a subtotal from a group with a null day or country.
    """
    history = read_table(spark, data_dir, "invoice_lines")
    return sales.daily_cube(sales.daily_sums(history), levels)


DAILY_COUNTRY_CUBE_SQL = _daily_totals_sql("CUBE")


def monthly_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers at every level of a cube over month and country.

    Subtotals merge the sketches of their cells, so customers are not double-counted.
    """
    lines = drop_missing(
        read_table(spark, data_dir, "invoice_lines"), names=["customer_id"]
    )
    line_counts = count_rows(lines, ["invoice_date", "country", "customer_id"])
    measures = {
        "line_count": subtotals.line_count("line_count"),
        "approx_customers": subtotals.distinct_estimate("customer_id"),
    }
    by_month = line_counts.withColumn("month", parse_invoice_month())
    return subtotals.cube(by_month, ["month", "country"], measures)
