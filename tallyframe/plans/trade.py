"""Queries on product sales, customer retention and late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.retail import days_late
from tallyframe.operators.quantiles import exact_quantiles
from tallyframe.plans.sql_fragments import DATED_HISTORY, LINE_REVENUE
from tallyframe.reports import customers, products, sales
from tallyframe.sources.store import open_store
from tallyframe.sources.tables import read_table

WAITING_SHARES = {"days_for_half": 0.5, "days_for_99_percent": 0.99, "days_for_all": 1}

_PAID = "quantity > 0 AND unit_price > 0 AND isfinite(unit_price)"


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product catalog using the most frequent description in each product's sales.

    The history has no product table, and a stock code can have several descriptions. ``agreement``
    is the top description's share of sales with a description; low values warrant manual review.
    """
    return products.catalog(read_table(spark, data_dir, "invoice_lines"))


PRODUCT_CATALOG_SQL = f"""
WITH names AS (
    SELECT stock_code, trim(description, ' ') AS name, count(*) AS uses FROM invoice_lines
    WHERE {_PAID} AND stock_code IS NOT NULL AND name <> '' GROUP BY ALL
)
SELECT stock_code, first(name ORDER BY uses DESC, name) AS description,
    max(uses) / sum(uses) AS agreement, count(*) - 1 AS other_descriptions
FROM names GROUP BY stock_code
"""


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes covering 80%, 15% and 5% of revenue.

    Class A products should always be in stock. Products without positive net revenue are excluded.
    """
    return products.revenue_classes(read_table(spark, data_dir, "invoice_lines"))


PRODUCT_REVENUE_CLASSES_SQL = f"""
WITH products AS (
    SELECT stock_code, sum({LINE_REVENUE}) AS revenue FROM invoice_lines
    WHERE stock_code IS NOT NULL GROUP BY stock_code HAVING revenue > 0
), accumulated AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, stock_code) AS through,
        sum(revenue) OVER () AS total
    FROM products
)
SELECT stock_code, revenue, through::DOUBLE / total AS cumulative_share, CASE
    WHEN 100 * (through - revenue) < 80 * total THEN 'A'
    WHEN 100 * (through - revenue) < 95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM accumulated
"""


def country_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units over the trailing seven days and the previous seven, per country and sales day.

    Full weeks cancel out day-of-week seasonality, so the two sums are comparable on any day.
    """
    return sales.weekly_trend(
        sales.daily_sums(read_table(spark, data_dir, "invoice_lines"))
    )


COUNTRY_WEEKLY_TREND_SQL = f"""
WITH days AS (
    SELECT day, country, sum(quantity)::BIGINT AS quantity
    FROM {DATED_HISTORY} WHERE day IS NOT NULL GROUP BY ALL
)
SELECT own.day, own.country, own.quantity,
    coalesce(sum(other.quantity) FILTER (own.day - other.day < 7), 0)::BIGINT AS last_week,
    coalesce(sum(other.quantity) FILTER (own.day - other.day >= 7), 0)::BIGINT AS week_before
FROM days AS own JOIN days AS other
    ON own.country IS NOT DISTINCT FROM other.country AND own.day - other.day BETWEEN 0 AND 13
GROUP BY ALL
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by month of first purchase.

    Month 0 contains the whole cohort. Months in which a cohort made no purchases are omitted.
    """
    return customers.cohorts(read_table(spark, data_dir, "invoice_lines"))


CUSTOMER_COHORTS_SQL = f"""
WITH purchases AS (
    SELECT customer_id, day, min(day) OVER (PARTITION BY customer_id) AS first_day
    FROM {DATED_HISTORY} WHERE {_PAID} AND customer_id IS NOT NULL AND day IS NOT NULL
)
SELECT strftime(first_day, '%Y-%m') AS cohort,
    date_diff('month', first_day, day)::INT AS months_later,
    count(DISTINCT customer_id) AS customers,
    customers / first(customers) OVER (PARTITION BY cohort ORDER BY months_later) AS share
FROM purchases GROUP BY cohort, months_later
"""


def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the sale it most likely reverses.

    The match is the customer's most recent prior purchase of the same product. Cancellations
    that are unmatched or exceed the quantity sold should be audited.
    """
    return customers.cancelled_sales(read_table(spark, data_dir, "day_lines"))


CANCELLATION_MATCHES_SQL = """
SELECT line.line_id, line.invoice_no, line.customer_id, line.stock_code, line.quantity,
    sale.line_id AS sale_line_id, sale.invoice_no AS sale_invoice_no,
    sale.quantity AS sale_quantity,
    (line.invoice_time::DATE - sale.invoice_time::DATE)::INT AS days_after_sale
FROM (FROM day_lines WHERE invoice_no LIKE 'C%') AS line
LEFT JOIN (FROM day_lines WHERE invoice_no NOT LIKE 'C%' AND quantity > 0) AS sale
    ON sale.customer_id = line.customer_id AND sale.stock_code = line.stock_code
    AND (sale.invoice_time < line.invoice_time
        OR sale.invoice_time = line.invoice_time AND sale.line_id < line.line_id)
QUALIFY row_number() OVER (
    PARTITION BY line.line_id ORDER BY sale.invoice_time DESC, sale.line_id DESC) = 1
"""


def delivery_lateness(
    spark: SparkSession, data_dir: str, *, shares: Mapping[str, float] = WAITING_SHARES
) -> DataFrame:
    """Compute p50, p99 and max arrival lag in days for timestamped lines, by country and overall.

    This shows how long late-arriving data affects daily totals and when they can be finalized.
    """
    lines = read_table(spark, data_dir, "day_lines").withColumn(
        "days_late", days_late()
    )
    quantiles = exact_quantiles(lines, "days_late", shares, ["country"])
    return quantiles.withColumnRenamed("value_count", "line_count")


DELIVERY_LATENESS_SQL = """
SELECT grouping(country) = 1 AS is_total, country, count(*) AS line_count,
    quantile_disc(days_late, 0.5) AS days_for_half,
    quantile_disc(days_late, 0.99) AS days_for_99_percent, max(days_late) AS days_for_all
FROM (SELECT country, (file_day - invoice_time::DATE)::INT AS days_late FROM day_lines)
WHERE days_late IS NOT NULL GROUP BY ROLLUP (country) HAVING line_count > 0
"""


def product_price_periods(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Derive each product's price history from sales and store it as SCD Type 2 validity periods.

    A period ends when the most frequent daily price on paid lines changes; days without sales
    don't close it. The current period has a null ``valid_until``. Undated lines are excluded.
    """
    periods = products.price_periods(read_table(spark, data_dir, "invoice_lines"))
    with open_store(spark, output, "price-periods").commit() as commit:
        stored_periods = commit.write("periods", periods)
    commit.supersede("periods")
    return stored_periods


PRODUCT_PRICE_PERIODS_SQL = f"""
WITH daily AS (
    SELECT stock_code, day, unit_price FROM {DATED_HISTORY}
    WHERE {_PAID} AND stock_code IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY count(*) DESC, unit_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day)
        - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY day) AS run
    FROM daily
)
SELECT stock_code, min(day) AS valid_from, lead(min(day)) OVER periods AS valid_until, unit_price,
    lag(unit_price) OVER periods AS previous_price, count(*) AS sales_days
FROM runs GROUP BY stock_code, unit_price, run
WINDOW periods AS (PARTITION BY stock_code ORDER BY min(day))
"""
