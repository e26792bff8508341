"""Build and flatten struct, array and map columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    create_map,
    explode,
    flatten,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from tallyframe.functions.columns import ColumnOrName, column
from tallyframe.operators.copies import count_duplicates


def pack_struct(df: DataFrame, name: str, fields: Sequence[str]) -> DataFrame:
    """Replace the columns in ``fields`` with a single non-null struct containing them."""
    other_cols = [column(col_name) for col_name in df.drop(*fields).columns]
    return df.select(*other_cols, struct(*map(column, fields)).alias(name))


def unpack_struct(
    df: DataFrame, name: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add a struct's fields (all by default) as top-level columns."""
    fields = fields or df.schema[name].dataType.names
    return df.withColumns({field: column(name).getField(field) for field in fields})


def explode_array(
    df: DataFrame,
    array_col: ColumnOrName,
    name: str,
    position_col: str = "position",
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per array element, with its 0-based position and all input columns.

    A null or empty array produces no rows, or one row with nulls if ``keep_empty`` is set.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    return df.select("*", explode_fn(column(array_col)).alias(position_col, name))


def pack_map(
    df: DataFrame, name: str, key: ColumnOrName, value: ColumnOrName
) -> DataFrame:
    """Add a single-entry map. Rows with a null key are dropped, since map keys cannot be null."""
    valid_df = df.filter(column(key).isNotNull())
    return valid_df.withColumn(name, create_map(column(key), column(value)))


def unfold_map(df: DataFrame, entries: ColumnOrName, key: str, value: str) -> DataFrame:
    """Explode a map into one row per entry, keeping all input columns."""
    return df.select("*", explode(column(entries)).alias(key, value))


def nest_rows(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    name: str,
    *,
    rows: int | None = None,
) -> DataFrame:
    """Collect each group into a sorted array with one struct of ``fields`` per input row.

    Duplicates are counted first and expanded only after sorting. Pass a known upper bound on the
    row count as ``rows`` to save a scan. The array is a single value, so a group that may exceed a
    task's memory needs a page number in its keys; see
    :func:`~tallyframe.operators.ordering.number_pages`.
    """
    run = struct(struct(*map(column, fields)).alias("record"), "_copies")
    runs = sort_array(collect_list(run))
    records = transform(
        runs, lambda r: array_repeat(r["record"], r["_copies"].cast("int"))
    )
    projected_df = df.select(*map(column, dict.fromkeys([*keys, *fields])))
    counts = count_duplicates(projected_df, "_copies", keys, rows=rows)
    return counts.groupBy(*map(column, keys)).agg(flatten(records).alias(name))
