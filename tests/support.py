"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.sources.tables import TABLE_SCHEMAS, table_path


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Requires an active Spark session."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows without using Python workers."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate the expression for each input value, supplied in a column named ``value``."""
    results = make_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).select(expression)
    return [result for (result,) in rows_of(results)]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, using a small tolerance for floats."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for found, wanted in zip(actual, expected):
        assert _values_match(found, wanted), f"found {found!r}, expected {wanted!r}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_has_schema(result: DataFrame, schema: str) -> None:
    assert result.schema.simpleString() == StructType.fromDDL(schema).simpleString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if name in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    actual = result.toArrow()
    if not _are_identical(actual, expected):
        assert_same_rows(actual, expected)


def write_text_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files under a directory from a mapping of file names to lines."""
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the shuffle bytes written. Only works in local mode."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    bytes_written = (
        metrics.getSourcesByName("executor").head().METRIC_SHUFFLE_BYTES_WRITTEN()
    )
    before = bytes_written.getCount()
    action()
    return bytes_written.getCount() - before


def _are_identical(left: pa.Table, right: pa.Table) -> bool:
    """Check flat tables for exact equality. This fast path avoids most row-by-row comparisons."""
    if any(
        pa.types.is_nested(data_type)
        for data_type in left.schema.types + right.schema.types
    ):
        return False
    sort_keys = [(name, "ascending") for name in left.column_names]
    return left.sort_by(sort_keys).columns == right.sort_by(sort_keys).columns


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sorted_rows(rows) -> list[tuple]:
    rows = (
        rows_of(rows)
        if isinstance(rows, (DataFrame, pa.Table))
        else map(_normalize_value, rows)
    )
    return sorted(rows, key=_sort_key)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
