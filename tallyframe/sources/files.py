"""Read well-formed CSV and JSON Lines files of any schema with Spark's built-in readers.

These readers fail fast on malformed records instead of returning nulls. Files that may contain
malformed records go through :mod:`~tallyframe.sources.landing` and are validated line by line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, format_string, lit, when
from pyspark.sql.types import StructType

from tallyframe.functions.columns import column
from tallyframe.session import scoped_settings

Paths = str | Sequence[str]

# Embedded quotes are escaped by doubling, and backslashes are literal.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV data with headers from files, directories or globs such as ``all/*.csv``.

    Headers are validated against ``schema``. If it is omitted, an extra pass infers the schema,
    treating timestamps without a time zone as ``TIMESTAMP_NTZ``. With ``multiLine``, files aren't
    splittable in either pass, so limit their size on write, e.g. with ``maxRecordsPerFile``.
    """
    schema = _parse_schema(schema)
    reader_options = {**_CSV_DIALECT, "inferSchema": schema is None, **options}
    with scoped_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        df = spark.read.load(_to_path_list(paths), "csv", schema, **reader_options)
    return _require_fields(df, schema)


def read_json(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str | None = None,
    *,
    mark_missing: str | None = None,
    **options: str,
) -> DataFrame:
    """Read JSON Lines from files, directories or globs. Schema inference takes an extra pass.

    A missing required field fails the read unless ``mark_missing`` is set. In that case, a column
    with that name holds each record's first missing required field, or null if there is none.
    """
    schema = _parse_schema(schema)
    df = spark.read.load(
        _to_path_list(paths), "json", schema, **{"mode": "FAILFAST", **options}
    )
    if mark_missing:
        return df.withColumn(mark_missing, _first_missing_field(schema))
    return _require_fields(df, schema)


def _parse_schema(schema: StructType | str | None) -> StructType | None:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _first_missing_field(schema: StructType | None) -> Column:
    required_fields = [field.name for field in schema or [] if not field.nullable]
    null_checks = [when(column(name).isNull(), name) for name in required_fields]
    return coalesce(*null_checks, lit(None).cast("string"))


def _require_fields(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Enforce non-nullable fields, which Spark's readers treat as nullable."""
    missing_field = _first_missing_field(schema)
    error_message = format_string("the required field %s is missing", missing_field)
    return df.filter(assert_true(missing_field.isNull(), error_message).isNull())
