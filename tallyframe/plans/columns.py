"""Queries that project, cast and derive columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyframe.functions.numbers import parse_integer, round_half_even, round_half_up
from tallyframe.functions.retail import REAL_QUANTITY_FORMULA
from tallyframe.functions.user import scalar_function
from tallyframe.operators.projection import (
    Expression,
    add_columns,
    cast_columns,
    drop_columns,
    project,
    rename_columns,
)
from tallyframe.operators.views import query_temp_view
from tallyframe.plans.sql_fragments import padded_integer_sql
from tallyframe.sources.tables import read_table

PROJECTED_COLUMNS = (
    "dest",
    "dest AS destination",
    "flight_count",
    "string(flight_count) AS count_text",
    "origin_country_name = dest AS within_country",
)

# Default SQL expressions for formula_columns, keyed by output column name.
LINE_FORMULAS = {
    "real_quantity": REAL_QUANTITY_FORMULA,
    "below_price": "(bigint(quantity) + 5) * 200 - 6 < unit_price",
}

OVERVIEW_FIGURES = (
    "count(*) AS records",
    "avg(flight_count) AS avg_count",
    "count(DISTINCT dest_country_name) AS destinations",
    "count(DISTINCT origin_country_name) AS origins",
)

ORIGINS_QUESTION = """
WITH routes AS (
    SELECT `This Long Column-Name` AS origin, dest_country_name, count(*) AS records,
        count(flight_count) AS counted, sum(double(flight_count)) AS flights
    FROM flights GROUP BY ALL
)
SELECT false AS is_total, origin, sum(records) AS records,
    try_divide(sum(flights), sum(counted)) AS avg_count, count(dest_country_name) AS destinations
FROM routes GROUP BY origin
UNION ALL
SELECT true, NULL, zeroifnull(sum(records)),
    try_divide(sum(flights), sum(counted)), count(DISTINCT dest_country_name)
FROM routes
"""


def flight_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[Expression] = PROJECTED_COLUMNS,
    exact_case: bool = False,
) -> DataFrame:
    """Return flight records with renamed, copied, dropped, derived and literal columns.

    ``columns`` are names or SQL expressions, case-insensitive unless ``exact_case`` is set. The
    default ``within_country`` column flags domestic flights and is null if either country is null.
    """
    flights = read_table(spark, data_dir, "flight_counts")
    flights = drop_columns(
        rename_columns(flights, {"dest_country_name": "dest"}), "report_year"
    )
    projected = project(flights, *columns, exact_case=exact_case)
    constants = {
        "number_one": lit(1),
        "five_text": lit("five"),
        "five_double": lit(5.0),
    }
    return add_columns(projected, constants)


FLIGHT_PROJECTION_SQL = """
SELECT dest_country_name AS dest, dest_country_name AS destination, flight_count,
    flight_count::VARCHAR AS count_text, origin_country_name = dest_country_name AS within_country,
    1 AS number_one, 'five' AS five_text, 5::DOUBLE AS five_double
FROM flight_counts
"""


def flight_overview(
    spark: SparkSession, data_dir: str, *, figures: Sequence[str] = OVERVIEW_FIGURES
) -> DataFrame:
    """Aggregate all flight records into one row using the SQL expressions in ``figures``."""
    return project(read_table(spark, data_dir, "flight_counts"), *figures)


FLIGHT_OVERVIEW_SQL = """
SELECT count(*) AS records, avg(flight_count) AS avg_count,
    count(DISTINCT dest_country_name) AS destinations,
    count(DISTINCT origin_country_name) AS origins
FROM flight_counts
"""


def flight_sql_over_view(
    spark: SparkSession, data_dir: str, *, question: str = ORIGINS_QUESTION
) -> DataFrame:
    """Query the ``flights`` temp view, by default for per-origin metrics and a grand total.

    The view's origin column is ``This Long Column-Name``, which must be backtick-quoted in SQL.
    """
    flights = read_table(spark, data_dir, "flight_counts")
    renamed = rename_columns(flights, {"origin_country_name": "This Long Column-Name"})
    return query_temp_view(renamed, "flights", question)


FLIGHT_SQL_OVER_VIEW_SQL = """
SELECT grouping(origin_country_name) = 1 AS is_total, origin_country_name AS origin,
    count(*) AS records, avg(flight_count) AS avg_count,
    count(DISTINCT dest_country_name) AS destinations
FROM flight_counts GROUP BY ROLLUP (origin_country_name)
"""


def formula_columns(
    spark: SparkSession, data_dir: str, *, formulas: Mapping[str, str] = LINE_FORMULAS
) -> DataFrame:
    """Evaluate arithmetic and comparison SQL expressions for each daily invoice line.

    ``formulas`` maps output column names to expressions, so analysts can add metrics without code
    changes. The default expressions widen the quantity type first to avoid overflow.
    """
    computed = add_columns(read_table(spark, data_dir, "day_lines"), formulas)
    return project(computed, "line_id", "customer_id", *formulas)


FORMULA_COLUMNS_SQL = """
SELECT line_id, customer_id, pow(quantity * unit_price, 2) + 5 AS real_quantity,
    (quantity::BIGINT + 5) * 200 - 6 < unit_price AS below_price
FROM day_lines
"""


def tolerant_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast between string, numeric and boolean types, returning null for invalid values.

    Cancellation numbers and alphanumeric stock codes aren't integers, so a strict cast would fail.
    """
    lines = read_table(spark, data_dir, "day_lines").select(
        "line_id",
        parse_integer("invoice_no", allow_padding=True).alias("invoice_number"),
        parse_integer("stock_code", allow_padding=True).alias("stock_number"),
        col("quantity").alias("quantity_text"),
        col("quantity").alias("quantity_flag"),
    )
    target_types = {"quantity_text": "string", "quantity_flag": "boolean"}
    return cast_columns(lines, target_types, tolerant=True)


TOLERANT_CASTS_SQL = f"""
SELECT line_id, {padded_integer_sql("invoice_no")} AS invoice_number,
    {padded_integer_sql("stock_code")} AS stock_number,
    quantity::VARCHAR AS quantity_text, quantity <> 0 AS quantity_flag
FROM day_lines
"""


def price_rounding(
    spark: SparkSession, data_dir: str, *, decimals: int = 0
) -> DataFrame:
    """Round prices using both half-up and half-even (banker's) rounding.

    The modes differ only on ties, where half-up rounds away from zero and so inflates sums of
    positive prices. Non-finite prices pass through unchanged.
    """
    return read_table(spark, data_dir, "day_lines").select(
        "line_id",
        "unit_price",
        round_half_up("unit_price", decimals).alias("half_up"),
        round_half_even("unit_price", decimals).alias("half_even"),
    )


PRICE_ROUNDING_SQL = """
SELECT line_id, unit_price, round(unit_price) AS half_up,
    if(abs(unit_price - trunc(unit_price)) = 0.5, 2 * round(unit_price / 2), half_up) AS half_even
FROM day_lines
"""


def quantity_cubed_user_function(
    spark: SparkSession,
    data_dir: str,
    *,
    function: Callable = lambda x: x**3,
    result_type: str = "double",
) -> DataFrame:
    """Apply a Python UDF to each invoice line's quantity, cubing it by default.

    ``function`` must be pure. It is never called with null, and its return type is ``result_type``.
    """
    cubed = scalar_function(function, result_type)("quantity").alias("cubed")
    history = read_table(spark, data_dir, "invoice_lines")
    return history.select("invoice_no", "stock_code", "quantity", cubed)


QUANTITY_CUBED_USER_FUNCTION_SQL = """
SELECT invoice_no, stock_code, quantity, (quantity::HUGEINT * quantity * quantity)::DOUBLE AS cubed
FROM invoice_lines
"""
