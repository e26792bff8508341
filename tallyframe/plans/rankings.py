"""Queries that rank rows within groups and compute running aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.sort_keys import ascending, descending
from tallyframe.operators.aggregates import aggregate
from tallyframe.operators.nulls import drop_missing
from tallyframe.operators.windows import with_window_metrics, running_max, top_ranked
from tallyframe.plans.sql_fragments import DATED_HISTORY
from tallyframe.reports import sales
from tallyframe.sources.tables import read_table


def customer_day_ranking(
    spark: SparkSession, data_dir: str, *, slice_days: bool = False
) -> DataFrame:
    """Rank purchases by quantity per customer and day, and add the running maximum.

    The largest quantity has rank 1 and nulls rank last. Ties share a rank, after which
    ``quantity_rank`` leaves gaps and ``quantity_dense_rank`` doesn't. A customer's undated lines
    form one window partition; lines with a null customer ID are dropped. Set ``slice_days`` if a
    single customer and day can have millions of distinct quantities.
    """
    lines = sales.with_day(read_table(spark, data_dir, "invoice_lines"))
    return sales.customer_day_ranks(lines, slice_days=slice_days)


CUSTOMER_DAY_RANKING_SQL = f"""
SELECT customer_id, day, quantity, (rank() OVER purchases)::INT AS quantity_rank,
    (dense_rank() OVER purchases)::INT AS quantity_dense_rank,
    max(quantity) OVER purchases AS max_quantity
FROM {DATED_HISTORY} WHERE customer_id IS NOT NULL
WINDOW purchases AS (PARTITION BY customer_id, day ORDER BY quantity DESC NULLS LAST)
"""


def customer_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's running maximum quantity in event-time order.

    Lines are ordered by invoice time and then ``line_id``, regardless of arrival time.
    Lines with a null customer ID or invoice time can't be ordered this way and are dropped.
    """
    lines = read_table(spark, data_dir, "day_lines")
    lines = lines.select("line_id", "customer_id", "invoice_time", "quantity")
    return with_window_metrics(
        drop_missing(lines, names=["customer_id", "invoice_time"]),
        ["customer_id"],
        [ascending("invoice_time"), ascending("line_id")],
        {"max_so_far": running_max("quantity")},
    )


CUSTOMER_RUNNING_MAX_SQL = """
SELECT line_id, customer_id, invoice_time, quantity,
    max(quantity) OVER (PARTITION BY customer_id ORDER BY invoice_time, line_id) AS max_so_far
FROM day_lines WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL
"""


def top_products_per_country(
    spark: SparkSession, data_dir: str, *, ranks: int = 6
) -> DataFrame:
    """Return each country's top ``ranks`` products by net quantity, including ties.

    Cancelled units are subtracted. Lines with a null country are ranked as a separate group.
    """
    history = read_table(spark, data_dir, "invoice_lines")
    lines = drop_missing(history, names=["stock_code", "quantity"])
    totals = aggregate(
        lines, ["country", "stock_code"], ["sum(quantity) AS total_quantity"]
    )
    return top_ranked(
        totals, ["country"], [descending("total_quantity")], ranks, "product_rank"
    )


TOP_PRODUCTS_PER_COUNTRY_SQL = """
SELECT country, stock_code, sum(quantity)::BIGINT AS total_quantity,
    (rank() OVER (PARTITION BY country ORDER BY total_quantity DESC))::INT AS product_rank
FROM invoice_lines WHERE stock_code IS NOT NULL AND quantity IS NOT NULL
GROUP BY country, stock_code QUALIFY product_rank <= 6
"""
