"""Product reports: catalog, ABC revenue classification and price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    row_number,
    struct,
    trim,
    when,
)

from tallyframe.functions import retail
from tallyframe.functions.columns import row_count
from tallyframe.functions.sort_keys import ascending, descending
from tallyframe.operators import windows
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.nulls import drop_missing
from tallyframe.operators.projection import add_columns_with_barrier
from tallyframe.workspace import checkpoint

# Cumulative revenue threshold (percent) for each class, with products sorted by descending revenue.
REVENUE_CLASSES = {"A": 80, "B": 95, "C": 100}


def catalog(lines: DataFrame) -> DataFrame:
    """Return each product's top ``description``, its ``agreement`` and the number of alternatives.

    Only paid purchases are used, since write-offs have staff notes in the description. The most
    frequent description is selected, with ties broken by ascending code point order.
    """
    purchases = drop_missing(lines, names=["stock_code"]).filter(
        retail.is_paid_purchase()
    )
    with_description = purchases.withColumn("description", trim("description")).filter(
        col("description") != ""
    )
    line_count = col("line_count")
    top_description = F.min(struct(-line_count, "description"))["description"]
    return (
        count_rows(with_description, ["stock_code", "description"])
        .groupBy("stock_code")
        .agg(
            top_description.alias("description"),
            (F.max(line_count) / F.sum(line_count)).alias("agreement"),
            (row_count() - 1).alias("other_descriptions"),
        )
    )


def revenue_classes(lines: DataFrame) -> DataFrame:
    """Assign each product with positive net ``revenue`` to one of the ``REVENUE_CLASSES``.

    ``cumulative_share`` is the running share of these products' total revenue, in descending
    revenue order. A product that crosses a class threshold is included in that class.
    """
    by_product = drop_missing(lines, names=["stock_code"]).groupBy("stock_code")
    product_revenue = by_product.agg(F.sum(retail.line_revenue()).alias("revenue"))
    positive_revenue = checkpoint(product_revenue.filter(col("revenue") > 0))
    metrics = {
        "through": windows.running_sum("revenue"),
        "total": windows.group_sum("revenue"),
    }
    sort_keys = [descending("revenue"), ascending("stock_code")]
    preceding_revenue = col("through") - col("revenue")
    total = col("total")
    class_exprs = [
        when(100 * preceding_revenue < threshold * total, name)
        for name, threshold in REVENUE_CLASSES.items()
    ]
    return windows.with_window_metrics(positive_revenue, [], sort_keys, metrics).select(
        "stock_code",
        "revenue",
        (col("through").cast("double") / total).alias("cumulative_share"),
        coalesce(*class_exprs).alias("revenue_class"),
    )


def price_periods(lines: DataFrame) -> DataFrame:
    """Collapse each product's consecutive sales days with the same price into validity periods.

    The daily price is the mode over paid lines, with ties going to the lowest price. Lines are
    pre-aggregated by product and day, keeping window partitions small even for best sellers.
    """
    purchases = drop_missing(lines, names=["stock_code"]).filter(
        retail.is_paid_purchase()
    )
    dated_purchases = add_columns_with_barrier(
        purchases, {"day": retail.parse_invoice_date()}
    ).filter("day IS NOT NULL")
    mode_price = F.min(struct(-col("line_count"), "unit_price"))["unit_price"]
    counts = count_rows(dated_purchases, ["stock_code", "day", "unit_price"])
    daily_prices = counts.groupBy("stock_code", "day").agg(
        mode_price.alias("unit_price")
    )

    product_window = Window.partitionBy("stock_code")
    ordered_window = product_window.orderBy("day")
    metrics = {
        "previous_price": lag("unit_price").over(ordered_window),
        "number": row_number().over(ordered_window),
        "end": row_count().over(product_window) + 1,
    }
    price_changes = daily_prices.withColumns(metrics).filter(
        "NOT unit_price <=> previous_price"
    )
    return price_changes.select(
        "stock_code",
        col("day").alias("valid_from"),
        lead("day").over(ordered_window).alias("valid_until"),
        "unit_price",
        "previous_price",
        (coalesce(lead("number").over(ordered_window), "end") - col("number")).alias(
            "sales_days"
        ),
    )
