"""Schema, parsing and validation for flight summary JSON Lines files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyframe.functions.columns import any_of
from tallyframe.functions.json_text import parse_json_struct
from tallyframe.operators.projection import add_columns_with_barrier
from tallyframe.sources.outcomes import OUTCOME, RECORD, REJECTED, SKIPPED

SUMMARY_FILES = "*-summary.json"
YEARLY_SUMMARY_FILES = "[0-9][0-9][0-9][0-9]-summary.json"

# Summary record schema as declared by the data providers: count is required and has metadata.
FLIGHT_SCHEMA = StructType(
    [
        StructField("DEST_COUNTRY_NAME", StringType()),
        StructField("ORIGIN_COUNTRY_NAME", StringType()),
        StructField("count", LongType(), nullable=False, metadata={"hello": "world"}),
    ]
)
FLIGHT_COLUMNS = ("dest_country_name", "origin_country_name", "flight_count")


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each line, adding ``FLIGHT_COLUMNS``, ``status`` and ``outcome``.

    The status is ``malformed``, with all values null, if the line isn't a single JSON object or
    has a type mismatch. It is ``no_count`` if the count is missing or null, and ``ok`` otherwise.
    Spark's built-in reader would enforce neither the types nor the required field. Blank lines
    are marked as skipped.
    """
    record = col("_record")
    is_missing_required = any_of(
        record[field.name].isNull() for field in FLIGHT_SCHEMA if not field.nullable
    )
    status = (
        when(record.isNull(), "malformed")
        .when(is_missing_required, "no_count")
        .otherwise("ok")
    )
    is_blank = ~col("raw_line").rlike(r"(?U)\S")
    outcome = when(status == "ok", RECORD).when(is_blank, SKIPPED).otherwise(REJECTED)
    value_cols = [
        record[field.name].alias(name, metadata=field.metadata)
        for name, field in zip(FLIGHT_COLUMNS, FLIGHT_SCHEMA)
    ]
    parsed = add_columns_with_barrier(
        lines, {"_record": parse_json_struct("raw_line", FLIGHT_SCHEMA)}
    )
    return parsed.select(
        *lines.columns, *value_cols, status.alias("status"), outcome.alias(OUTCOME)
    )
