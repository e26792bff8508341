"""Reports on customer activity over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trunc, when

from tallyframe.functions import retail
from tallyframe.functions.sort_keys import ascending
from tallyframe.functions.times import format_year_month, months_apart
from tallyframe.operators import windows
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.nulls import drop_missing, filter_missing
from tallyframe.operators.projection import add_columns_with_barrier
from tallyframe.operators.rowsets import distinct_rows, union_by_name


def cohorts(history: DataFrame) -> DataFrame:
    """Compute active ``customers`` and retention ``share`` per ``cohort`` and ``months_later``.

    A customer's cohort is the month of their first dated, paid purchase. Partitions of both
    windows hold at most one row per calendar month, regardless of purchase volume.
    """
    purchases = drop_missing(history, names=["customer_id"]).filter(
        retail.is_paid_purchase()
    )
    purchase_dates = distinct_rows(purchases, ["customer_id", "invoice_date"])
    with_month = add_columns_with_barrier(
        purchase_dates, {"month": trunc(retail.parse_invoice_date(), "month")}
    )
    active_months = drop_missing(distinct_rows(with_month, ["customer_id", "month"]))
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = active_months.select(
        format_year_month(first_month).alias("cohort"),
        months_apart("month", first_month).cast("int").alias("months_later"),
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    counts = count_rows(cohort_activity, cohort_activity.columns, "customers")
    return counts.withColumn("share", col("customers") / cohort_size)


def cancelled_sales(day_lines: DataFrame) -> DataFrame:
    """Match each cancellation to the customer's most recent prior purchase of the same product.

    A running maximum over a time-ordered window avoids joining cancellations to all of a
    customer's purchases. The ``sale_`` columns are null if there is no match or the cancellation
    is missing its customer, product or timestamp.
    """
    keys = ["customer_id", "stock_code"]
    order_cols = ["invoice_time", "line_id"]
    is_sale = ~retail.is_cancellation() & (col("quantity") > 0)
    sale = when(is_sale, struct(*order_cols, "invoice_no", "quantity"))
    lines = day_lines.select(*keys, *order_cols, "invoice_no", "quantity")
    with_latest_sale = windows.with_window_metrics(
        drop_missing(lines, names=[*keys, *order_cols]),
        keys,
        [ascending(name) for name in order_cols],
        {"sale": windows.running_max(sale)},
    )
    null_key_lines = filter_missing(lines, [*keys, *order_cols])
    cancellations = union_by_name([with_latest_sale, null_key_lines]).filter(
        retail.is_cancellation()
    )
    return cancellations.selectExpr(
        "line_id",
        "invoice_no",
        *keys,
        "quantity",
        "sale.line_id AS sale_line_id",
        "sale.invoice_no AS sale_invoice_no",
        "sale.quantity AS sale_quantity",
        "datediff(date(invoice_time), date(sale.invoice_time)) AS days_after_sale",
    )
