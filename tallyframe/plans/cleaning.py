"""Queries that handle missing values and write the cleaned sales history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.retail import EMPTY_DESCRIPTION, MISSING_DESCRIPTION
from tallyframe.functions.text import coalesce_as_string
from tallyframe.operators import nulls
from tallyframe.plans.sql_fragments import DATED_HISTORY
from tallyframe.reports.sales import clean_history
from tallyframe.sources.store import open_store
from tallyframe.sources.tables import read_table


def description_or_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with its description, falling back to the customer ID.

    Empty descriptions are preserved. The label is null only if both columns are null.
    """
    label = coalesce_as_string("description", "customer_id").alias("label")
    return read_table(spark, data_dir, "day_lines").select("line_id", label)


DESCRIPTION_OR_CUSTOMER_SQL = """
SELECT line_id, coalesce(description, customer_id::VARCHAR) AS label FROM day_lines
"""


def complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines with no missing values.

    NaN prices count as missing; empty strings and unparseable dates don't.
    """
    return nulls.drop_missing(read_table(spark, data_dir, "invoice_lines"), "any")


COMPLETE_LINES_SQL = """
SELECT * FROM invoice_lines WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(unit_price)
"""


def nonempty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invoice lines in which every value is missing.

    These rows come from comma-only lines in the exports and would inflate row counts.
    """
    return nulls.drop_missing(read_table(spark, data_dir, "invoice_lines"), "all")


NONEMPTY_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE coalesce(invoice_no, stock_code, description, invoice_date, country) IS NOT NULL
    OR coalesce(quantity, customer_id) IS NOT NULL OR NOT isnan(unit_price)
"""


def guest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines with no customer ID, which all per-customer reports exclude."""
    return nulls.filter_missing(
        read_table(spark, data_dir, "invoice_lines"), ["customer_id"]
    )


GUEST_LINES_SQL = "SELECT * FROM invoice_lines WHERE customer_id IS NULL"


def drop_unidentified_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = ("stock_code", "invoice_no"),
) -> DataFrame:
    """Return daily lines that have a stock code or an invoice number.

    A line is dropped only if all columns in ``names`` are missing, which makes it untraceable.
    """
    return nulls.drop_missing(read_table(spark, data_dir, "day_lines"), "all", names)


DROP_UNIDENTIFIED_LINES_SQL = """
SELECT * FROM day_lines WHERE stock_code IS NOT NULL OR invoice_no IS NOT NULL
"""


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in daily lines with shared or per-column defaults, and replace empty descriptions.

    Fill values are cast to the column type, so the number 5 becomes ``'5'`` in a string column.
    Guest lines keep their null ``customer_id``.
    """
    stock_code_copy = col("stock_code").alias("stock_code_own_fill")
    return (
        read_table(spark, data_dir, "day_lines")
        .select(
            "line_id",
            "invoice_no",
            "stock_code",
            stock_code_copy,
            "description",
            "customer_id",
        )
        .transform(nulls.fill_missing, "all", ["invoice_no", "stock_code"])
        .transform(
            nulls.fill_each,
            {"stock_code_own_fill": 5, "description": MISSING_DESCRIPTION},
        )
        .transform(nulls.replace_values, {"": EMPTY_DESCRIPTION}, ["description"])
    )


FILL_MISSING_VALUES_SQL = """
SELECT line_id, coalesce(invoice_no, 'all') AS invoice_no,
    coalesce(stock_code, 'all') AS stock_code, coalesce(stock_code, '5') AS stock_code_own_fill,
    if(description = '', 'UNKNOWN', coalesce(description, 'No Value')) AS description, customer_id
FROM day_lines
"""


def clean_history_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the cleaned sales history partitioned by month; reruns overwrite it in one commit.

    Drops empty rows, trims and fills descriptions, parses timestamps, and then deduplicates.
    Lines without a parseable timestamp are written to the null month partition.
    """
    cleaned_df = clean_history(read_table(spark, data_dir, "invoice_lines"))
    # Month has low cardinality, so let each task write one file per month to avoid another shuffle.
    with open_store(spark, output, "clean-history").commit() as commit:
        stored_df = commit.write("history", cleaned_df, partition_by=["month"])
    commit.supersede("history")
    return stored_df


CLEAN_HISTORY_TABLE_SQL = f"""
SELECT DISTINCT invoice_no, stock_code,
    CASE trim(description, ' ') WHEN '' THEN 'UNKNOWN'
        ELSE coalesce(trim(description, ' '), 'No Value') END AS description,
    quantity, invoice_time, unit_price, customer_id, country, month
FROM {DATED_HISTORY} AS line
WHERE coalesce(invoice_no, stock_code, line.description, invoice_date, country) IS NOT NULL
    OR coalesce(quantity, unit_price, customer_id) IS NOT NULL
"""
