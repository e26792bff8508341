"""Machine learning and pattern mining queries on purchase data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from tallyframe.functions.retail import is_paid_purchase
from tallyframe.models.itemsets import association_rules, frequent_itemsets
from tallyframe.models.recommendations import recommend
from tallyframe.models.regression import fit_additive_model
from tallyframe.models.segments import assign_segments
from tallyframe.operators.aggregates import aggregate
from tallyframe.operators.nulls import drop_missing
from tallyframe.operators.sampling import DEFAULT_SEED, hash_to_uniform
from tallyframe.sources.tables import read_table


def _sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines").filter(col("quantity") > 0)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.005,
    min_baskets: int = 5,
    max_size: int = 3,
) -> DataFrame:
    """Find frequent itemsets of up to ``max_size`` products, treating each invoice as a basket.

    An itemset must appear in at least ``min_baskets`` invoices and at least a ``min_support``
    fraction of all invoices with a sale. Counts are exact, and large baskets are not truncated.
    """
    params = {
        "min_support": min_support,
        "min_baskets": min_baskets,
        "max_size": max_size,
    }
    itemsets = frequent_itemsets(
        _sold_lines(spark, data_dir), "invoice_no", "stock_code", **params
    )
    return itemsets.withColumnRenamed("items", "stock_codes")


FREQUENT_PRODUCT_SETS_SQL = """
WITH contents AS (
    SELECT DISTINCT invoice_no, stock_code FROM invoice_lines
    WHERE quantity > 0 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL
), limits AS (
    SELECT count(DISTINCT invoice_no) AS total, greatest(5, total * 0.005) AS least FROM contents
), singles AS (
    SELECT invoice_no, stock_code, [stock_code] AS codes FROM contents
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= (SELECT least FROM limits)
), pairs AS (
    SELECT invoice_no, b.stock_code, a.codes || b.codes AS codes
    FROM singles a JOIN singles b USING (invoice_no) WHERE a.stock_code < b.stock_code
    QUALIFY count(*) OVER (PARTITION BY a.codes, b.codes) >= (SELECT least FROM limits)
), triples AS (
    SELECT invoice_no, b.stock_code, a.codes || b.codes AS codes
    FROM pairs a JOIN singles b USING (invoice_no) WHERE a.stock_code < b.stock_code
)
SELECT codes AS stock_codes, len(codes)::INT AS set_size, count(*) AS baskets,
    baskets / (SELECT total FROM limits) AS support
FROM (FROM singles UNION ALL FROM pairs UNION ALL FROM triples)
GROUP BY codes HAVING baskets >= (SELECT least FROM limits)
"""


def product_association_rules(
    spark: SparkSession, data_dir: str, *, min_confidence: float = 0.5
) -> DataFrame:
    """Return product association rules with their confidence and lift."""
    itemsets = frequent_itemsets(
        _sold_lines(spark, data_dir), "invoice_no", "stock_code"
    )
    rules = association_rules(itemsets, min_confidence)
    return rules.withColumnsRenamed({"given": "given_codes", "then": "stock_code"})


PRODUCT_ASSOCIATION_RULES_SQL = f"""
WITH sets AS ({FREQUENT_PRODUCT_SETS_SQL}), rules AS (
    SELECT list_filter(stock_codes, lambda code: code <> stock_code) AS given_codes, stock_code,
        baskets
    FROM (SELECT *, unnest(stock_codes) AS stock_code FROM sets WHERE set_size > 1)
)
SELECT rules.*, rules.baskets / premise.baskets AS confidence, confidence / single.support AS lift
FROM rules JOIN sets AS premise ON premise.stock_codes = given_codes
    JOIN sets AS single ON single.stock_codes = [stock_code]
WHERE confidence >= 0.5
"""


def quantity_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_share: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each purchase's log quantity from its log price and a per-customer effect.

    About ``held_out_share`` of the lines are flagged ``held_out`` as a test set; the model is
    trained on the rest.
    """
    derived = {
        "held_out": hash_to_uniform(["line_id"], seed) < held_out_share,
        "log_quantity": log("quantity"),
        "log_price": log("unit_price"),
    }
    lines = (
        read_table(spark, data_dir, "day_lines")
        .filter(is_paid_purchase())
        .withColumns(derived)
    )
    training = lines.filter("NOT held_out")
    model = fit_additive_model(training, "log_quantity", "log_price", ["customer_id"])
    predictions = model.predict(lines, "predicted_log_quantity")
    return predictions.select(
        "line_id", "quantity", "held_out", "predicted_log_quantity"
    )


def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster customers by purchase count, average quantity and average price.

    The features are log-transformed because they span orders of magnitude. Only paid purchases are
    included. Segment IDs are arbitrary labels.
    """
    purchases = read_table(spark, data_dir, "invoice_lines").filter(is_paid_purchase())
    features = {
        "line_count": "count(*)",
        "avg_quantity": "avg(quantity)",
        "avg_price": "avg(unit_price)",
    }
    aggs = [f"{expr} AS {name}" for name, expr in features.items()]
    customers = aggregate(
        drop_missing(purchases, names=["customer_id"]), ["customer_id"], aggs
    )
    return assign_segments(customers, [log(name) for name in features], segments)


def product_recommendations(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Recommend ``count`` products that each customer hasn't bought but similar customers have.

    ``position`` is the rank, where 1 is best, and ``score`` is the predicted preference.
    """
    return recommend(_sold_lines(spark, data_dir), "customer_id", "stock_code", count)
