"""Streaming queries that process all available daily delivery files and then stop."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.tables import table_path
from tallyframe.streaming import jobs
from tallyframe.streaming.deliveries import FILES_PER_BATCH


def stream_day_lines_append(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Append delivered lines to a table exactly once, adding each line's arrival delay in days.

    Lines with neither an invoice number nor a stock code go to a separate quarantine table.
    """
    source_path = table_path(data_dir, "day_lines")
    return jobs.append_lines(
        spark, source_path, output, files_per_batch=files_per_batch
    )["lines"]


STREAM_DAY_LINES_APPEND_SQL = """
SELECT *, (file_day - invoice_time::DATE)::INT AS days_late
FROM day_lines WHERE invoice_no IS NOT NULL OR stock_code IS NOT NULL
"""


def stream_daily_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Upsert totals by day and country from the delivery stream.

    Lines are grouped by invoice date, so late-arriving data updates previously written totals.
    """
    source_path = table_path(data_dir, "day_lines")
    return jobs.upsert_daily_totals(
        spark, source_path, output, files_per_batch=files_per_batch
    )


STREAM_DAILY_TOTALS_UPSERT_SQL = """
SELECT invoice_time::DATE AS day, country, count(*) AS line_count,
    sum(quantity)::BIGINT AS total_quantity
FROM day_lines GROUP BY ALL
"""


def stream_distinct_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate a stream that contains redelivered invoice lines.

    Duplicates get a new ``line_id`` and ``file_day``, so the key is just the eight invoice columns.
    """
    source_path = table_path(data_dir, "day_lines")
    return jobs.append_distinct_lines(
        spark, source_path, output, files_per_batch=files_per_batch
    )


STREAM_DISTINCT_LINES_SQL = (
    "SELECT DISTINCT * EXCLUDE (line_id, file_day) FROM day_lines"
)


def stream_customer_day_max(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Upsert the maximum and mean quantity per customer and day from the delivery stream.

    Lines with a null customer ID or invoice time are dropped; late-arriving lines are always kept.
    """
    source_path = table_path(data_dir, "day_lines")
    return jobs.upsert_customer_days(
        spark, source_path, output, files_per_batch=files_per_batch
    )


STREAM_CUSTOMER_DAY_MAX_SQL = """
SELECT customer_id, invoice_time::DATE AS day, count(*) AS line_count,
    max(quantity) AS max_quantity, avg(quantity) AS avg_quantity
FROM day_lines WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL GROUP BY ALL
"""
