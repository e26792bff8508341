"""Queries for date parsing and date arithmetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    date_add,
    date_sub,
    datediff,
    when,
)

from tallyframe.functions import times
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.filters import filter_greater_than
from tallyframe.operators.projection import add_columns_with_barrier
from tallyframe.plans.sql_fragments import (
    dashed_date_sql,
    iso_time_sql,
    month_first_time_sql,
)
from tallyframe.sources.tables import read_table

HISTORY_LAYOUTS = {
    "month_first": times.MONTH_FIRST_TIME,
    "iso_time": times.ISO_TIME,
    "iso_date": times.ISO_DATE,
}


def run_date_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily invoice line with the run timestamp, the UTC run date and its age in days.

    All rows share one timestamp, so a persisted result records when it was produced.
    """
    return (
        read_table(spark, data_dir, "day_lines")
        .select("line_id", "file_day", current_timestamp().alias("run_time"))
        .withColumn("run_day", times.to_utc_date("run_time"))
        .withColumn("age_days", datediff("run_day", "file_day"))
    )


def period_date_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered periods, then compute five-day offsets and day and month differences.

    Only valid ``yyyy-MM-dd`` dates are parsed; anything else yields null in the dependent columns.
    Differences are start minus end, so they are negative when the start precedes the end.
    """
    periods = read_table(spark, data_dir, "date_entries").select(
        "entry_id",
        times.parse_date("start_text", times.ISO_DATE).alias("start_date"),
        times.parse_date("end_text", times.ISO_DATE).alias("end_date"),
    )
    return periods.select(
        "*",
        date_sub("start_date", 5).alias("five_days_before"),
        date_add("start_date", 5).alias("five_days_after"),
        datediff("start_date", "end_date").alias("days_apart"),
        times.months_apart("start_date", "end_date").alias("months_apart"),
    )


PERIOD_DATE_ARITHMETIC_SQL = f"""
SELECT entry_id, ({dashed_date_sql("start_text")})::DATE AS start_date,
    ({dashed_date_sql("end_text")})::DATE AS end_date,
    start_date - 5 AS five_days_before, start_date + 5 AS five_days_after,
    (start_date - end_date)::INT AS days_apart,
    round(date_diff('month', end_date, start_date) + if(
        start_date = last_day(start_date) AND end_date = last_day(end_date),
        0, (day(start_date) - day(end_date)) / 31), 8) AS months_apart
FROM date_entries
"""


def day_first_dates(
    spark: SparkSession, data_dir: str, *, after: str = "2017-12-12"
) -> DataFrame:
    """Parse ``yyyy-dd-MM`` due dates and return those after the cutoff date.

    There is no month-first fallback, since dates like ``2017-12-11`` are valid in both formats.
    Unparseable entries are dropped.
    """
    due_date = times.parse_date("due_text", times.DAY_FIRST_DATE)
    entries = add_columns_with_barrier(
        read_table(spark, data_dir, "date_entries"), {"due_date": due_date}
    )
    due_time = col("due_date").cast("timestamp_ntz").alias("due_time")
    return filter_greater_than(entries, "due_date", after).select(
        "entry_id", "due_date", due_time
    )


DAY_FIRST_DATES_SQL = f"""
SELECT entry_id, due_time::DATE AS due_date, due_time
FROM (SELECT entry_id, {dashed_date_sql("due_text", "%Y-%d-%m")} AS due_time FROM date_entries)
WHERE due_date > DATE '2017-12-12'
"""


def invoice_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct invoice date string with its detected format and parsed timestamp.

    This shows what the reports lose by parsing only the ``month_first`` format: they group all
    ``iso_time``, ``iso_date``, ``unreadable`` and ``missing`` lines under a null date.
    """
    date_counts = count_rows(
        read_table(spark, data_dir, "invoice_lines"), ["invoice_date"]
    )
    parse_exprs = {
        name: times.parse_time("invoice_date", fmt)
        for name, fmt in HISTORY_LAYOUTS.items()
    }
    detected_format = when(col("invoice_date").isNull(), "missing")
    for name in parse_exprs:
        detected_format = detected_format.when(col(name).isNotNull(), name)
    return date_counts.withColumns(parse_exprs).select(
        *date_counts.columns,
        detected_format.otherwise("unreadable").alias("layout"),
        coalesce(*parse_exprs).alias("invoice_time"),
    )


INVOICE_TIME_PARSE_SQL = f"""
WITH readings AS (
    SELECT invoice_date, count(*) AS line_count,
        {month_first_time_sql("invoice_date")} AS month_first,
        {iso_time_sql("invoice_date")} AS iso_time, {dashed_date_sql("invoice_date")} AS iso_date
    FROM invoice_lines GROUP BY invoice_date
)
SELECT invoice_date, line_count, CASE
    WHEN invoice_date IS NULL THEN 'missing'
    WHEN month_first IS NOT NULL THEN 'month_first'
    WHEN iso_time IS NOT NULL THEN 'iso_time'
    WHEN iso_date IS NOT NULL THEN 'iso_date'
    ELSE 'unreadable' END AS layout, coalesce(month_first, iso_time, iso_date) AS invoice_time
FROM readings
"""
