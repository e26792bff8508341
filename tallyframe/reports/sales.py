"""Reports on invoice lines in the sales history."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    size,
    trim,
    unix_date,
    when,
    zeroifnull,
)

from tallyframe.functions import retail
from tallyframe.functions.columns import any_of, row_count
from tallyframe.functions.numbers import finite_or_null
from tallyframe.functions.sort_keys import descending
from tallyframe.functions.statistics import population_stddev
from tallyframe.functions.times import format_year_month
from tallyframe.operators import subtotals, windows
from tallyframe.operators.aggregates import Statistics, aggregate, count_rows
from tallyframe.operators.copies import count_duplicates
from tallyframe.operators.nested import nest_rows
from tallyframe.operators.nulls import drop_missing, fill_each, replace_values
from tallyframe.operators.pivots import pivot_dynamic
from tallyframe.operators.projection import rename_columns
from tallyframe.operators.rowsets import repeat_rows_in_place, union_by_name

DAY_AND_COUNTRY = ("day", "country")
DOCUMENT_LINE = ("stock_code", "quantity", "unit_price")


def with_day(history: DataFrame) -> DataFrame:
    """Add a ``day`` column parsed from ``invoice_date``; unparseable dates become null."""
    return history.withColumn("day", retail.parse_invoice_date())


def daily_sums(history: DataFrame) -> DataFrame:
    """Sum ``quantity`` and finite ``price`` values by day and country.

    Date parsing dominates the per-row cost and many lines share a date string, so lines are
    pre-aggregated by date string and country before parsing.
    """
    agg_exprs = [F.sum("quantity").alias("quantity"), F.sum("price").alias("price")]
    with_price = history.withColumn("price", finite_or_null("unit_price"))
    partial_sums = aggregate(with_price, ["invoice_date", "country"], agg_exprs)
    return aggregate(with_day(partial_sums), DAY_AND_COUNTRY, agg_exprs)


def with_typed_time(history: DataFrame) -> DataFrame:
    """Replace ``invoice_date`` with a parsed ``invoice_time``, preserving column order."""
    parsed = history.withColumn("invoice_date", retail.parse_invoice_time())
    return rename_columns(parsed, {"invoice_date": "invoice_time"})


def clean_history(history: DataFrame) -> DataFrame:
    """Drop all-null rows, normalize descriptions, parse times, deduplicate and add ``month``."""
    has_any_value = any_of(col(name).isNotNull() for name in history.columns)
    lines = history.filter(has_any_value).withColumn("description", trim("description"))
    lines = replace_values(lines, {"": retail.EMPTY_DESCRIPTION}, ["description"])
    lines = fill_each(lines, {"description": retail.MISSING_DESCRIPTION})
    deduplicated = count_duplicates(
        with_typed_time(lines), "_copies", rows=history.count()
    )
    return deduplicated.drop("_copies").withColumn(
        "month", format_year_month("invoice_time")
    )


def overall_totals(lines: DataFrame) -> DataFrame:
    """Return a single row of line counts, stock code counts and quantity statistics.

    Stock codes and quantities are pre-aggregated separately. Two ``DISTINCT`` aggregates in one
    aggregation would make Spark expand every input row into three.
    """
    code_counts = count_rows(lines, ["stock_code"], "code_lines")
    quantity_counts = count_rows(
        drop_missing(lines, names=["quantity"]), ["quantity"], "sales"
    )
    non_null_code_count = F.sum(when(col("stock_code").isNotNull(), col("code_lines")))
    total_quantity = F.sum(col("quantity") * col("sales"))
    return union_by_name([code_counts, quantity_counts]).agg(
        zeroifnull(F.sum("code_lines")).alias("records"),
        zeroifnull(non_null_code_count).alias("stock_code_count"),
        count("stock_code").alias("distinct_stock_codes"),
        zeroifnull(F.sum("sales")).alias("total_transactions"),
        total_quantity.alias("total_purchases"),
        F.sum("quantity").alias("distinct_quantity_sum"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        (total_quantity / F.sum("sales")).alias("avg_purchases"),
    )


def invoice_line_counts(lines: DataFrame) -> DataFrame:
    """Count lines per invoice and customer."""
    return count_rows(lines, ["invoice_no", "customer_id"])


def invoice_statistics(
    lines: DataFrame, statistics: Statistics | None = None
) -> DataFrame:
    """Aggregate by invoice, defaulting to the count, mean and standard deviation of quantity."""
    default_statistics = [
        "count(quantity) AS quantity_count",
        "avg(quantity) AS avg_quantity",
        population_stddev("quantity").alias("quantity_deviation"),
    ]
    return aggregate(lines, ["invoice_no"], statistics or default_statistics)


def customer_day_ranks(lines: DataFrame, *, slice_days: bool = False) -> DataFrame:
    """Rank lines by quantity per non-null customer and ``day``, and add the running maximum.

    Tied lines have identical metrics, so they are grouped, ranked once and expanded afterwards.
    This limits each window partition to one row per distinct quantity. If that could still be
    millions of rows, ``slice_days`` splits the partition across tasks at the cost of scanning the
    input more than once. The result is the same.
    """
    keys = ["customer_id", "day"]
    purchases = drop_missing(lines, names=["customer_id"])
    metrics = {
        "through": windows.running_sum("copies"),
        "dense_rank": windows.dense_rank(),
        "max_quantity": windows.running_max("quantity"),
    }
    with_metrics = windows.with_window_metrics(
        count_rows(purchases, [*keys, "quantity"], "copies"),
        keys,
        [descending("quantity")],
        metrics,
        largest_group=None if slice_days else windows.UNCUT_GROUP_ROWS,
    )
    ranks = with_metrics.select(
        *keys,
        "quantity",
        (col("through") - col("copies") + 1).cast("int").alias("quantity_rank"),
        col("dense_rank").cast("int").alias("quantity_dense_rank"),
        "max_quantity",
        "copies",
    )
    return repeat_rows_in_place(ranks, "copies")


def daily_rollup(
    daily_totals: DataFrame, levels: Collection[int] | None = None
) -> DataFrame:
    """Roll up :func:`daily_sums` quantities (level 0) by day (1) and overall (3), sorted by day."""
    metrics = {"total_quantity": subtotals.total("quantity")}
    return _sort_by_day(
        subtotals.rollup(daily_totals, DAY_AND_COUNTRY, metrics, levels)
    )


def daily_cube(
    daily_totals: DataFrame, levels: Collection[int] | None = None
) -> DataFrame:
    """Return the :func:`daily_rollup` levels plus quantity subtotals by country (level 2)."""
    metrics = {"total_quantity": subtotals.total("quantity")}
    return _sort_by_day(subtotals.cube(daily_totals, DAY_AND_COUNTRY, metrics, levels))


def daily_pivot(daily_totals: DataFrame) -> DataFrame:
    """Pivot materialized :func:`daily_sums` to one row per day and two columns per country."""
    return pivot_dynamic(daily_totals, ["day"], "country")


def weekly_trend(daily_totals: DataFrame) -> DataFrame:
    """Compute trailing and previous 7-day quantities per country from dated :func:`daily_sums`.

    The input has one row per country and day, so window partitions stay small.
    """
    country_window = Window.partitionBy("country").orderBy(unix_date("day"))
    week_windows = {
        "last_week": country_window.rangeBetween(-6, 0),
        "week_before": country_window.rangeBetween(-13, -7),
    }
    rolling_sums = [
        zeroifnull(F.sum("quantity").over(window)).alias(name)
        for name, window in week_windows.items()
    ]
    # Filtering before the window would trigger predicate pushdown and parse every line's date.
    return drop_missing(
        daily_totals.select(*DAY_AND_COUNTRY, "quantity", *rolling_sums), names=["day"]
    )


def customer_summaries(history: DataFrame) -> DataFrame:
    """Summarize date range, invoices, cancellations, products and revenue per non-null customer.

    Lines are pre-aggregated by invoice and by product before grouping by customer. This mitigates
    skew from high-volume customers and avoids ``count(DISTINCT)``.
    """
    customer_lines = drop_missing(history, names=["customer_id"])
    # An invoice's lines usually share a date string, so aggregate first to parse it only once.
    agg_exprs = [
        row_count().alias("line_count"),
        F.sum(retail.line_revenue()).alias("revenue"),
    ]
    partial_sums = with_day(
        aggregate(
            customer_lines, ["customer_id", "invoice_no", "invoice_date"], agg_exprs
        )
    )
    invoices = partial_sums.groupBy("customer_id", "invoice_no").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").alias("revenue"),
    )
    products = customer_lines.select("customer_id", "stock_code").distinct()
    return (
        union_by_name([invoices, products])
        .groupBy("customer_id")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("line_count").alias("line_count"),
            count("invoice_no").alias("invoices"),
            count_if(retail.is_cancellation()).alias("cancellations"),
            count("stock_code").alias("products"),
            zeroifnull(F.sum("revenue")).alias("revenue"),
        )
    )


def build_invoice_documents(
    lines: DataFrame, keys: Sequence[str] = ("invoice_no",), *, rows: int | None = None
) -> DataFrame:
    """Build a document per invoice or invoice page with its line count, stock codes and lines."""
    nested = nest_rows(
        drop_missing(lines, names=keys), keys, DOCUMENT_LINE, "lines", rows=rows
    )
    return nested.select(
        *keys,
        size("lines").cast("bigint").alias("line_count"),
        array_compact(array_distinct("lines.stock_code")).alias("stock_codes"),
        "lines",
    )


def _sort_by_day(totals: DataFrame) -> DataFrame:
    return totals.orderBy("day", subtotals.LEVEL, "country")
