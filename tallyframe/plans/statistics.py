"""Queries on the distribution of quantities and prices."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.numbers import parse_integer
from tallyframe.operators.projection import add_columns_with_barrier
from tallyframe.operators.quantiles import approximate_quantiles, exact_quantiles
from tallyframe.operators.statistics import (
    covariance_and_correlation,
    moments,
    find_outliers,
)
from tallyframe.plans.sql_fragments import padded_integer_sql
from tallyframe.sources.tables import read_table

PRICE_QUARTILES = {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}


def quantity_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variance, skewness and kurtosis of the quantities sold.

    Variance and standard deviation are returned in both population and sample forms. ``skew`` and
    ``excess_kurtosis`` are population statistics, and are null if all quantities are equal.
    """
    stats = moments(read_table(spark, data_dir, "invoice_lines"), "quantity")
    return stats.withColumnRenamed("value_count", "quantities")


QUANTITY_MOMENTS_SQL = """
SELECT count(quantity) AS quantities, avg(quantity) AS mean,
    var_pop(quantity) AS population_variance, var_samp(quantity) AS sample_variance,
    stddev_pop(quantity) AS population_deviation, stddev_samp(quantity) AS sample_deviation,
    avg(distance ** 3) / nullif(population_variance, 0) ** 1.5 AS skew,
    avg(distance ** 4) / nullif(population_variance, 0) ** 2 - 3 AS excess_kurtosis
FROM (SELECT quantity, quantity - avg(quantity) OVER () AS distance FROM invoice_lines)
"""


def quantity_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between quantity and price over the sales history.

    Uses only the ``pairs`` with a non-null quantity and a finite price. The correlation is null if
    either column has zero variance.
    """
    history = read_table(spark, data_dir, "invoice_lines")
    return covariance_and_correlation(history, "quantity", "unit_price").select(
        "pairs", "correlation"
    )


QUANTITY_PRICE_CORRELATION_SQL = """
SELECT count(*) AS pairs, nullif(corr(quantity, unit_price), 'NaN') AS correlation
FROM invoice_lines WHERE quantity IS NOT NULL AND isfinite(unit_price)
"""


def invoice_quantity_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation between numeric invoice numbers and quantities.

    Invoice numbers increase over time, so this checks for a trend without needing parseable dates.
    Cancellations are excluded because their invoice numbers start with a letter.
    """
    parsed_columns = {"invoice_number": parse_integer("invoice_no", allow_padding=True)}
    history = add_columns_with_barrier(
        read_table(spark, data_dir, "invoice_lines"), parsed_columns
    )
    return covariance_and_correlation(history, "invoice_number", "quantity")


INVOICE_QUANTITY_COVARIANCE_SQL = f"""
SELECT count(*) AS pairs, covar_samp(number, quantity) AS sample_covariance,
    covar_pop(number, quantity) AS population_covariance,
    nullif(corr(number, quantity), 'NaN') AS correlation
FROM (SELECT {padded_integer_sql("invoice_no")} AS number, quantity FROM invoice_lines)
WHERE number IS NOT NULL AND quantity IS NOT NULL
"""


def price_median_approx(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.05
) -> DataFrame:
    """Estimate the median unit price to within ``rank_error``.

    The estimate is an observed price, computed in a single pass without a full sort.
    """
    history = read_table(spark, data_dir, "invoice_lines")
    probabilities = {"median_price": 0.5}
    quantiles = approximate_quantiles(
        history, "unit_price", probabilities, rank_error=rank_error
    )
    return quantiles.withColumnRenamed("value_count", "prices")


def product_price_quartiles_approx(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.05
) -> DataFrame:
    """Estimate each product's unit price quartiles in a single pass."""
    history = read_table(spark, data_dir, "invoice_lines")
    quantiles = approximate_quantiles(
        history, "unit_price", PRICE_QUARTILES, ["stock_code"], rank_error=rank_error
    )
    return quantiles.withColumnRenamed("value_count", "prices")


def price_quantiles_exact(
    spark: SparkSession, data_dir: str, *, shares: Mapping[str, float] = PRICE_QUARTILES
) -> DataFrame:
    """Compute exact unit price quantiles (quartiles by default), per country and overall.

    Each is the lowest price whose cumulative frequency reaches its share, without interpolation.
    ``is_total`` distinguishes the overall row from the null-country group.
    """
    history = read_table(spark, data_dir, "invoice_lines")
    quantiles = exact_quantiles(history, "unit_price", shares, ["country"])
    return quantiles.withColumnRenamed("value_count", "prices")


PRICE_QUANTILES_EXACT_SQL = """
SELECT grouping(country) = 1 AS is_total, country, count(*) AS prices,
    quantile_disc(unit_price, 0.25) AS lower_quartile,
    quantile_disc(unit_price, 0.5) AS median_price,
    quantile_disc(unit_price, 0.75) AS upper_quartile
FROM invoice_lines WHERE isfinite(unit_price) GROUP BY ROLLUP (country) HAVING prices > 0
"""


def quantity_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.0
) -> DataFrame:
    """Return lines whose quantity has an absolute per-product z-score above ``threshold``.

    These are candidates for data entry errors and bulk orders. A product with a constant quantity
    has no outliers.
    """
    history = read_table(spark, data_dir, "invoice_lines")
    lines = history.select("invoice_no", "stock_code", "quantity")
    return find_outliers(lines, "quantity", ["stock_code"], threshold)


# The threshold comparison is squared and cross-multiplied to keep the arithmetic exact.
QUANTITY_OUTLIERS_SQL = """
WITH products AS (
    SELECT stock_code, count(quantity)::HUGEINT AS n, sum(quantity) AS total,
        sum(quantity::HUGEINT * quantity) AS squares, stddev_samp(quantity) AS deviation
    FROM invoice_lines GROUP BY stock_code
)
SELECT invoice_no, stock_code, quantity, (quantity - total / n) / deviation AS z_score
FROM invoice_lines JOIN products USING (stock_code)
WHERE (n * quantity - total) * (n * quantity - total) * (n - 1)
    > 9 * n * (n * squares - total * total)
"""
