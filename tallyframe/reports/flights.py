"""Reports on flight records (origin, destination, flight count and year)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
)

from tallyframe.functions.columns import row_count
from tallyframe.functions.sort_keys import descending
from tallyframe.operators.filters import filter_by_values, filter_rows
from tallyframe.operators.ordering import top_rows

ORIGIN = "origin_country_name"
DESTINATION = "dest_country_name"

# Most routes start or end in HUB. Reports on low-count routes filter out EXCLUDED_ORIGIN.
HUB = "United States"
EXCLUDED_ORIGIN = "Croatia"
RARE_BELOW = 2


def rare_records(
    flights: DataFrame,
    threshold: int = RARE_BELOW,
    excluded_origin: str = EXCLUDED_ORIGIN,
) -> DataFrame:
    """Return records with fewer than ``threshold`` flights, dropping null and excluded origins."""
    return filter_rows(
        flights, col("flight_count") < threshold, col(ORIGIN) != excluded_origin
    )


def single_flights_abroad(flights: DataFrame, hub: str = HUB) -> DataFrame:
    """Return records with exactly one flight and a non-null origin other than ``hub``."""
    return filter_by_values(
        filter_rows(flights, "flight_count = 1"), ORIGIN, [hub], others=True
    )


def top_records_by_count(flights: DataFrame, limit: int = 6) -> DataFrame:
    """Return the top ``limit`` records by flight count, with their positions."""
    return top_rows(flights, limit, [descending("flight_count")])


def yearly_figures(flights: DataFrame) -> DataFrame:
    """Count records, countries, routes, and domestic and low-count records per year.

    A null country counts as a distinct origin and as a route endpoint, but not as a destination.
    Records are pre-aggregated by route to reduce the input to the distinct counts.
    """
    routes = flights.groupBy("report_year", ORIGIN, DESTINATION).agg(
        row_count().alias("records"),
        count("flight_count").alias("counted"),
        F.sum(col("flight_count").cast("double")).alias("flights"),
        F.max("flight_count").alias("largest"),
        count_if(col("flight_count") < RARE_BELOW).alias("rare"),
    )

    def sum_where(condition, col_name):
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return routes.groupBy("report_year").agg(
        F.sum("records").alias("records"),
        try_divide(F.sum("flights"), F.sum("counted")).alias("avg_count"),
        F.max("largest").alias("max_count"),
        count_distinct(DESTINATION).alias("destinations"),
        count_distinct(struct(ORIGIN)).alias("origins"),
        row_count().alias("routes"),
        sum_where(col(ORIGIN) == col(DESTINATION), "records").alias("within_country"),
        sum_where(col(ORIGIN) != EXCLUDED_ORIGIN, "rare").alias("rare_records"),
    )


def route_edges(flights: DataFrame) -> DataFrame:
    """Convert records with non-null endpoints and at least one flight to weighted graph edges."""
    has_endpoints = col(ORIGIN).isNotNull() & col(DESTINATION).isNotNull()
    valid_flights = filter_rows(flights, has_endpoints, "flight_count > 0")
    return valid_flights.select(ORIGIN, DESTINATION, "flight_count").toDF(
        "source", "target", "weight"
    )
