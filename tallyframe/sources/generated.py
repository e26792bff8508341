"""DataFrames built from in-memory rows or generated ranges rather than from files."""

import operator
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructField, StructType


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples or Rows whose values are in schema order.

    Row lengths, value types, ranges and nullability are validated eagerly rather than on the
    first action. The rows are embedded in the query plan, so reading them starts no Python
    workers.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    try:
        if any(len(row) != len(schema) for row in rows):
            raise ValueError(f"each row needs {len(schema)} values")
        arrays = [
            _to_validated_array([row[i] for row in rows], field)
            for i, field in enumerate(schema)
        ]
    except (TypeError, ValueError, OverflowError) as error:
        raise ValueError(f"a row doesn't fit the schema: {error}") from error
    return spark.createDataFrame(pa.table(arrays, schema.names), schema)


def number_range(spark: SparkSession, count: int, name: str = "num") -> DataFrame:
    """Return the integers from 0 to ``count - 1``, generated on the executors."""
    return spark.range(count).toDF(name)


def _to_validated_array(values: list, field: StructField) -> pa.Array:
    if not field.nullable and None in values:
        raise ValueError(f"{field.name} is required")
    # Arrow validates types and ranges itself, but would silently truncate fractional values.
    if isinstance(field.dataType, IntegralType):
        values = [None if value is None else operator.index(value) for value in values]
    return pa.array(values, to_arrow_type(field.dataType))
