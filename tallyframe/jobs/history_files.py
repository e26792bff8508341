"""Jobs that process the CSV exports of the full sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from tallyframe.functions.retail import parse_invoice_time
from tallyframe.jobs.loading import LoadedFiles, load_new_files
from tallyframe.reports import sales
from tallyframe.sources.landing import open_landing_zone
from tallyframe.sources.outcomes import RECORD, has_outcome
from tallyframe.sources.retail_csv import (
    CSV_FILES,
    HISTORY_FIELDS,
    check_lines,
    read_records,
)
from tallyframe.sources.store import open_store
from tallyframe.sources.tables import write_table
from tallyframe.workspace import new_folder


def report_history(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    view: str = "history_records"
) -> dict[str, DataFrame]:
    """Build and write the sales reports from all exports.

    The files are parsed once into ``records``, which includes a day column and is also registered
    as a temp view. Each report then reads only the columns it needs, and the reports by day and
    country share the pre-aggregated ``daily_sums`` table.
    """
    lines = open_landing_zone(spark, location, CSV_FILES).lines()
    with open_store(spark, output, "history-report").commit() as commit:
        records = commit.write(
            "records", sales.with_day(read_records(lines, HISTORY_FIELDS))
        )
        daily_sums = commit.write("daily_sums", sales.daily_sums(records))
        reports = {
            "totals": sales.overall_totals(records),
            "invoice_line_counts": sales.invoice_line_counts(records),
            "invoice_statistics": sales.invoice_statistics(records),
            "customer_day_ranks": sales.customer_day_ranks(records),
            "daily_rollup": sales.daily_rollup(daily_sums),
            "daily_cube": sales.daily_cube(daily_sums),
            "daily_pivot": sales.daily_pivot(daily_sums),
        }
        stored_tables = commit.write_all(reports)
    records.createOrReplaceTempView(view)
    return {"records": records, **stored_tables}


def load_history(
    spark: SparkSession, location: str, output: str | None = None, *, commits: int = 1
) -> LoadedFiles:
    """Load new exports with a parsed ``invoice_time``, resuming from the last commit.

    The ledger also tracks each file's ``undated`` record count and ``total_quantity``.
    """

    def validate_lines(lines: DataFrame) -> DataFrame:
        return check_lines(lines, HISTORY_FIELDS).withColumn(
            "invoice_time", parse_invoice_time()
        )

    is_record = has_outcome(RECORD)
    ledger_metrics = [
        count_if(is_record & col("invoice_time").isNull()).alias("undated"),
        zeroifnull(F.sum(when(is_record, col("quantity")))).alias("total_quantity"),
    ]
    landing = open_landing_zone(spark, location, CSV_FILES)
    store = open_store(spark, output, "history-load")
    return load_new_files(
        landing, store, validate_lines, figures=ledger_metrics, commits=commits
    )


def build_history_table(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Create the ``invoice_lines`` table in ``output`` for use by the named queries.

    It holds the valid records from all exports; use :func:`load_history` to find the invalid lines.
    """
    records = read_records(
        open_landing_zone(spark, location, CSV_FILES).lines(), HISTORY_FIELDS
    )
    return write_table(records, output or new_folder(spark, "tables"), "invoice_lines")
