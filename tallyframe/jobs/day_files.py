"""Jobs that process the stores' daily CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, left, lit, size, when

from tallyframe.functions import retail
from tallyframe.functions.columns import row_count
from tallyframe.functions.json_text import to_json_object
from tallyframe.functions.text import split_words
from tallyframe.functions.times import ISO_DATE, parse_date
from tallyframe.jobs.loading import LoadedFiles, load_new_files
from tallyframe.operators.nulls import fill_each
from tallyframe.operators.profiles import summarize_columns
from tallyframe.sources.inference import infer_csv_schemas
from tallyframe.sources.landing import open_landing_zone, file_basename
from tallyframe.sources.outcomes import RECORD, has_outcome
from tallyframe.sources.retail_csv import (
    CSV_FILES,
    DAY_FIELDS,
    check_lines,
    read_records,
)
from tallyframe.sources.store import open_store
from tallyframe.sources.tables import table_path, write_table
from tallyframe.workspace import new_folder


def prepare_days(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    view: str = "day_records"
) -> dict[str, DataFrame]:
    """Parse the daily files once and write four tables.

    ``records`` holds the valid lines with an invoice number or stock code, and is also registered
    as a temp view. ``prepared_lines`` fills nulls and adds flags and derived columns,
    ``column_summary`` profiles each column, and ``messages`` holds each record as a JSON string.
    """
    lines = open_landing_zone(spark, location, CSV_FILES).lines()
    valid_records = read_records(lines, DAY_FIELDS).filter(
        retail.has_invoice_or_stock_code()
    )
    with open_store(spark, output, "day-preparation").commit() as commit:
        records = commit.write("records", valid_records)
        tables = {
            "prepared_lines": _prepare_records(records),
            "column_summary": summarize_columns(records),
            "messages": records.select(
                to_json_object(retail.MESSAGE_KEYS).alias("json_string")
            ),
        }
        stored_tables = commit.write_all(tables)
    records.createOrReplaceTempView(view)
    return {"records": records, **stored_tables}


def load_days(
    spark: SparkSession, location: str, output: str | None = None, *, commits: int = 1
) -> LoadedFiles:
    """Idempotently load new daily files into a typed table, quarantining invalid lines."""
    landing = open_landing_zone(spark, location, CSV_FILES)
    store = open_store(spark, output, "day-load")
    return load_new_files(
        landing, store, partial(check_lines, fields=DAY_FIELDS), commits=commits
    )


def validate_days(spark: SparkSession, location: str) -> DataFrame:
    """Return every line that violates the schema, with its first error as ``reason``."""
    lines = open_landing_zone(spark, location, CSV_FILES).lines()
    validated = check_lines(lines, DAY_FIELDS)
    return validated.filter(col("reason").isNotNull()).select(*lines.columns, "reason")


def infer_day_schemas(spark: SparkSession, location: str) -> DataFrame:
    """Infer the type of each column in each file."""
    return infer_csv_schemas(
        open_landing_zone(spark, location, CSV_FILES).lines(), DAY_FIELDS
    )


def find_type_drift(spark: SparkSession, location: str) -> DataFrame:
    """Return each column's inferred types, with the file count and first and last file per type.

    A column with multiple rows would change type from day to day under schema inference.
    Files in which a column has no values give no type information and are not counted for it.
    """
    column_types = infer_day_schemas(spark, location).filter(col("filled") > 0)
    return column_types.groupBy("position", "column_name", "column_type").agg(
        row_count().alias("files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )


def build_day_table(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Create the ``day_lines`` table in ``output`` for use by the named queries.

    It holds the valid records, with ``file_day`` parsed from the file name's ``yyyy-MM-dd`` prefix.
    Rejected lines are written to ``day_lines_quarantine`` in the same folder with their ``reason``,
    which is ``file_day`` for an otherwise valid line whose file name has no valid date prefix.
    """
    folder = output or new_folder(spark, "tables")
    lines = open_landing_zone(spark, location, CSV_FILES).numbered_lines()
    day = parse_date(left(file_basename(), lit(10)), ISO_DATE)
    reason = coalesce("reason", when(has_outcome(RECORD) & day.isNull(), "file_day"))
    validated = check_lines(lines, DAY_FIELDS).withColumns(
        {"file_day": day, "reason": reason}
    )
    table = write_table(
        validated.filter(has_outcome(RECORD) & day.isNotNull()), folder, "day_lines"
    )
    rejected = validated.filter("reason IS NOT NULL").select(*lines.columns, "reason")
    rejected.write.parquet(table_path(folder, "day_lines_quarantine"))
    return table


def _prepare_records(records: DataFrame) -> DataFrame:
    return fill_each(records, {"description": retail.MISSING_DESCRIPTION}).select(
        "invoice_no",
        "stock_code",
        "invoice_time",
        "customer_id",
        "description",
        expr(retail.REAL_QUANTITY_FORMULA).alias("real_quantity"),
        retail.is_expensive_postage().eqNullSafe(True).alias("is_expensive"),
        retail.description_color().alias("color"),
        size(split_words("description")).alias("word_count"),
    )
