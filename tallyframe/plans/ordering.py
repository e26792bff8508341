"""Queries that sort, number and limit rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.sort_keys import ascending, descending
from tallyframe.operators.ordering import (
    first_rows,
    number_duplicate_rows,
    sort_rows,
    with_null_ordering_ranks,
)
from tallyframe.reports.flights import DESTINATION, top_records_by_count
from tallyframe.sources.tables import read_table


def flights_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all flight records by count and then destination, both ascending.

    Nulls sort first. Large groups of tied records are distributed across multiple tasks.
    """
    records = read_table(spark, data_dir, "flight_counts")
    return sort_rows(records, [ascending("flight_count"), ascending(DESTINATION)])


FLIGHTS_BY_COUNT_SQL = """
SELECT * FROM flight_counts ORDER BY flight_count NULLS FIRST, dest_country_name NULLS FIRST
"""


def flight_total_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to flight records by descending count and then destination.

    Row numbers are consecutive from 1, and null counts sort last. Numbering is distributed across
    all tasks, even when most records tie.
    """
    records = read_table(spark, data_dir, "flight_counts")
    return number_duplicate_rows(
        records, [descending("flight_count"), ascending(DESTINATION)]
    )


def customer_order_null_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily lines by customer ID, ascending and descending, with nulls first and last.

    A rank is one plus the number of strictly preceding lines, so a customer's lines share a rank.
    """
    lines = read_table(spark, data_dir, "day_lines").select("line_id", "customer_id")
    return with_null_ordering_ranks(lines, "customer_id")


CUSTOMER_ORDER_NULL_PLACEMENT_SQL = """
SELECT line_id, customer_id,
    rank() OVER (ORDER BY customer_id ASC NULLS FIRST) AS up_nulls_first,
    rank() OVER (ORDER BY customer_id ASC NULLS LAST) AS up_nulls_last,
    rank() OVER (ORDER BY customer_id DESC NULLS FIRST) AS down_nulls_first,
    rank() OVER (ORDER BY customer_id DESC NULLS LAST) AS down_nulls_last
FROM day_lines
"""


def top_flight_counts(
    spark: SparkSession, data_dir: str, *, count: int = 6
) -> DataFrame:
    """Return the top ``count`` flight records by flight count.

    Records are not aggregated by route first. Ties are broken arbitrarily.
    """
    return top_records_by_count(read_table(spark, data_dir, "flight_counts"), count)


def flight_limit(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return ``count`` arbitrary flight records to preview the table without a full scan."""
    return first_rows(read_table(spark, data_dir, "flight_counts"), count)


def latest_lines_preview(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the ``count`` most recently delivered lines as a deterministic preview."""
    lines = read_table(spark, data_dir, "day_lines")
    return first_rows(lines, count, [descending("file_day"), descending("line_id")])


LATEST_LINES_PREVIEW_SQL = (
    "SELECT * FROM day_lines ORDER BY file_day DESC, line_id DESC LIMIT 10"
)
