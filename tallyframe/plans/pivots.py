"""Queries that build pivot tables and crosstabs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallyframe.functions import retail
from tallyframe.operators.aggregates import aggregate, count_rows
from tallyframe.operators.filters import filter_greater_than
from tallyframe.operators.pivots import select_pivot_column, pivot_dynamic, pivot_static
from tallyframe.plans.sql_fragments import DATED_HISTORY, FIRST_COLOR
from tallyframe.reports import sales
from tallyframe.reports.flights import DESTINATION, ORIGIN
from tallyframe.sources.store import open_store
from tallyframe.sources.tables import read_table

# Default pivot values for countries and years.
LISTED_COUNTRIES = {"USA": "usa", "Velmora": "velmora", "St. Orrivan": "st_orrivan"}
REPORT_YEARS = range(2010, 2016)


def daily_country_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    countries: Mapping[str, str] = LISTED_COUNTRIES,
) -> DataFrame:
    """Pivot daily quantity and price sums into two columns per listed country.

    ``countries`` maps each exact country name to its column prefix, so the schema never depends
    on the data. A cell is null if the country had no sales that day.
    """
    sums = sales.daily_sums(read_table(spark, data_dir, "invoice_lines"))
    measures = {"quantity": "quantity", "price": "price"}
    return pivot_static(sums, ["day"], "country", countries, measures)


_COUNTRY_SUMS = ", ".join(
    f"""(sum(quantity) FILTER (country = '{country}'))::BIGINT AS {label}_quantity,
    sum(unit_price) FILTER (country = '{country}' AND isfinite(unit_price)) AS {label}_price"""
    for country, label in LISTED_COUNTRIES.items()
)
DAILY_COUNTRY_PIVOT_SQL = (
    f"SELECT day, {_COUNTRY_SUMS} FROM {DATED_HISTORY} GROUP BY day"
)


def usa_pivot_column(
    spark: SparkSession,
    data_dir: str,
    *,
    after: str = "2011-12-05",
    output: str | None = None,
) -> DataFrame:
    """Write a dynamic pivot of all countries and read back the daily USA quantities.

    Returns one row per day with sales after ``after``, with null if the USA had no sales that day.
    """
    history = read_table(spark, data_dir, "invoice_lines")
    with open_store(spark, output, "daily-pivot").commit() as commit:
        sums = commit.write("daily_sums", sales.daily_sums(history))
        pivoted = commit.write("daily_pivot", sales.daily_pivot(sums))
    usa = select_pivot_column(pivoted, ["day"], "USA", "quantity")
    return filter_greater_than(usa, "day", after).selectExpr(
        "day", "bigint(quantity) AS usa_quantity"
    )


USA_PIVOT_COLUMN_SQL = f"""
SELECT day, (sum(quantity) FILTER (country = 'USA'))::BIGINT AS usa_quantity
FROM {DATED_HISTORY} WHERE day > DATE '2011-12-05' GROUP BY day
"""


def stock_quantity_crosstab(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count lines by product and quantity, returning the non-empty crosstab cells in long format.

    Writes both the cells and the wide table, with a column per quantity and 0 in empty cells.
    """
    counts = count_rows(
        read_table(spark, data_dir, "invoice_lines"), ["stock_code", "quantity"]
    )
    with open_store(spark, output, "crosstab").commit() as commit:
        cells = commit.write("cells", counts)
        commit.write(
            "crosstab", pivot_dynamic(cells, ["stock_code"], "quantity", empty=0)
        )
    return cells


STOCK_QUANTITY_CROSSTAB_SQL = """
SELECT stock_code, quantity, count(*) AS line_count FROM invoice_lines GROUP BY ALL
"""


def monthly_color_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly units sold by the first color in the description.

    Each line counts toward one column (``no_color`` if unmatched), so rows sum to monthly totals.
    """
    color = coalesce(retail.description_color(), lit(""))
    lines = read_table(spark, data_dir, "invoice_lines").withColumn("color", color)
    sums = aggregate(lines, ["invoice_date", "color"], ["sum(quantity) AS units"])
    by_month = sums.withColumn("month", retail.parse_invoice_month())
    labels = {name: name.lower() for name in retail.COLORS} | {"": "no_color"}
    units = pivot_static(
        by_month, ["month"], "color", labels, {"units": "units"}, name="{label}"
    )
    return units.fillna(0)


_COLOR_SUMS = ", ".join(
    f"coalesce(sum(quantity) FILTER (color = '{name}'), 0)::BIGINT AS {name.lower() or 'no_color'}"
    for name in (*retail.COLORS, "")
)
MONTHLY_COLOR_SALES_SQL = f"""
SELECT month, {_COLOR_SUMS}
FROM (SELECT *, coalesce({FIRST_COLOR}, '') AS color FROM {DATED_HISTORY}) GROUP BY month
"""


def route_year_pivot(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Pivot each route's flight counts by report year and add a total across all years.

    A year with no records for the route is null, which is distinct from zero flights.
    """
    return pivot_static(
        read_table(spark, data_dir, "flight_counts"),
        [ORIGIN, DESTINATION],
        "report_year",
        {year: str(year) for year in years},
        {"flights": "flight_count"},
        name="{measure}_{label}",
        row_totals=[F.sum("flight_count").alias("total_flights")],
    )


_YEAR_SUMS = ", ".join(
    f"(sum(flight_count) FILTER (report_year = {year}))::BIGINT AS flights_{year}"
    for year in REPORT_YEARS
)
ROUTE_YEAR_PIVOT_SQL = f"""
SELECT origin_country_name, dest_country_name, {_YEAR_SUMS},
    sum(flight_count)::BIGINT AS total_flights
FROM flight_counts GROUP BY ALL
"""
