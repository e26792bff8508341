"""The Parquet tables that the named queries read, and their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

FILE_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"

TABLE_SCHEMAS = {
    "invoice_lines": (
        "invoice_no string, stock_code string, description string, quantity int, "
        "invoice_date string, unit_price double, customer_id bigint, country string"
    ),
    "day_lines": (
        "line_id bigint, file_day date, "
        "invoice_no string, stock_code string, description string, quantity int, "
        "invoice_time timestamp_ntz, unit_price double, customer_id bigint, country string"
    ),
    "flight_counts": (
        "dest_country_name string, origin_country_name string, flight_count bigint, report_year int"
    ),
    "day_csv_lines": FILE_LINES_SCHEMA,
    "history_csv_lines": FILE_LINES_SCHEMA,
    "flight_json_lines": FILE_LINES_SCHEMA,
    "json_messages": "message_id bigint, json_string string",
    "date_entries": "entry_id bigint, start_text string, end_text string, due_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a table for the named queries and read it back. The table must not already exist."""
    df.to(StructType.fromDDL(TABLE_SCHEMAS[name])).write.parquet(
        table_path(data_dir, name)
    )
    return read_table(df.sparkSession, data_dir, name)


def row_location_hash() -> Column:
    """Hash each row's file path and row index, for a DataFrame read directly from Parquet.

    The hash distinguishes duplicate rows and is deterministic, so no checkpoint is needed.
    """
    return xxhash64("_metadata.file_path", "_metadata.row_index")
