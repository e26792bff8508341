"""Schema inference over every value in the landed files, returned as a queryable DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from tallyframe.functions.csv_text import parse_csv_field
from tallyframe.functions.json_text import json_members, member_key, member_kind
from tallyframe.functions.numbers import is_integer_text, is_number_text
from tallyframe.functions.times import ISO_TIME, parse_time
from tallyframe.operators.projection import add_columns_with_barrier
from tallyframe.sources.retail_csv import (
    RAW_FIELDS,
    CsvField,
    has_expected_field_count,
    is_empty_or_header,
    with_raw_fields,
)

# One bit per type, so the types seen across any number of rows aggregate into a single bitmask.
_TYPE_NAMES = ("integer", "double", "timestamp", "boolean", "array", "struct", "string")
_TYPE_BITS = {type_name: 2**index for index, type_name in enumerate(_TYPE_NAMES)}


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Return the type and non-null count of each top-level key in lines that are JSON objects."""
    members = lines.select(explode(json_members("raw_line")).alias("member"))
    member_types = members.select(
        member_key("member").alias("field_name"), member_kind("member").alias("kind")
    )
    type_bit = coalesce(
        *[when(col("kind") == name, bit) for name, bit in _TYPE_BITS.items()]
    )
    return member_types.groupBy("field_name").agg(
        _common_type(bit_or(type_bit)).alias("field_type"),
        count("kind").alias("filled"),
    )


def infer_csv_schemas(lines: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    """Infer column types per file, which exposes schema drift between files.

    Only the headers of ``fields`` are used. Lines with a different field count are ignored.
    """
    split_lines = with_raw_fields(lines.filter(~is_empty_or_header(fields))).filter(
        has_expected_field_count(fields)
    )
    cells = split_lines.select(
        "file_name", posexplode(RAW_FIELDS).alias("place", "field")
    )
    values = add_columns_with_barrier(cells, {"value": parse_csv_field("field")})
    column_stats = values.groupBy("file_name", "place").agg(
        count("value").alias("filled"),
        bit_or(_infer_type_bit(col("value"))).alias("kinds"),
    )
    return column_stats.select(
        "file_name",
        (col("place") + 1).alias("position"),
        get(lit([field.header for field in fields]), "place").alias("column_name"),
        "filled",
        _common_type(col("kinds")).alias("column_type"),
    )


def _infer_type_bit(text: Column) -> Column:
    return (
        when(is_integer_text(text), _TYPE_BITS["integer"])
        .when(is_number_text(text), _TYPE_BITS["double"])
        .when(
            text.contains(":") & parse_time(text, ISO_TIME).isNotNull(),
            _TYPE_BITS["timestamp"],
        )
        .when(text.isNotNull(), _TYPE_BITS["string"])
    )


def _common_type(type_mask: Column) -> Column:
    """Return the only type in the mask, ``double`` for mixed numeric types, or else ``string``."""
    types_by_mask = {bit: name for name, bit in _TYPE_BITS.items()} | {
        _TYPE_BITS["integer"] | _TYPE_BITS["double"]: "double"
    }
    cases = [when(type_mask == mask, name) for mask, name in types_by_mask.items()]
    return coalesce(*cases, lit("string"))
