"""Queries that deduplicate, union, sample and split rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.rowsets import distinct_rows, union_labelled
from tallyframe.operators.sampling import (
    DEFAULT_SEED,
    assign_splits,
    sample_keys,
    sample_rows,
)
from tallyframe.plans.sql_fragments import DATED_HISTORY
from tallyframe.reports.flights import DESTINATION, ORIGIN
from tallyframe.reports.sales import with_typed_time
from tallyframe.sources.store import open_store
from tallyframe.sources.tables import read_table


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct origin and destination pairs.

    Routes are directional, and a null country is treated as a distinct value.
    """
    return distinct_rows(
        read_table(spark, data_dir, "flight_counts"), [ORIGIN, DESTINATION]
    )


DISTINCT_ROUTES_SQL = (
    "SELECT DISTINCT origin_country_name, dest_country_name FROM flight_counts"
)


def retail_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily deliveries with the sales history, labelling each row with its source.

    Columns are matched by name after the history's date strings are parsed as timestamps. History
    rows have a null ``file_day``. All rows are kept, including duplicates.
    """
    tables = {
        "daily": read_table(spark, data_dir, "day_lines").drop("line_id"),
        "history": with_typed_time(read_table(spark, data_dir, "invoice_lines")),
    }
    return union_labelled(tables, "source")


RETAIL_UNION_BY_NAME_SQL = f"""
SELECT 'daily' AS source, * EXCLUDE (line_id) FROM day_lines
UNION ALL BY NAME
SELECT 'history' AS source, * EXCLUDE (invoice_date, day, month) FROM {DATED_HISTORY}
"""


def flight_sample(
    spark: SparkSession, data_dir: str, *, share: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a fraction of the flight records without replacement.

    Rows are sampled independently, even duplicates. The same files and seed give the same sample.
    """
    return sample_rows(read_table(spark, data_dir, "flight_counts"), share, seed)


def flight_bootstrap_sample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Resample the flight records with replacement, for estimating a statistic's variability."""
    records = read_table(spark, data_dir, "flight_counts")
    return sample_rows(records, 1.0, seed, with_replacement=True)


def invoice_key_sample(
    spark: SparkSession, data_dir: str, *, share: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a fraction of the invoices with all their lines, independent of partitioning.

    Row-level sampling would produce partial invoices. Selection instead uses a hash of the invoice
    number and the seed, so lines with a null invoice number are never sampled.
    """
    return sample_keys(
        read_table(spark, data_dir, "invoice_lines"), ["invoice_no"], share, seed
    )


def flight_random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = (0.25, 0.75),
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Randomly split the flight records and write them partitioned by ``split_no``.

    The assignment is materialized once, so every record is in exactly one split.
    """
    splits = assign_splits(read_table(spark, data_dir, "flight_counts"), weights, seed)
    with open_store(spark, output, "flight-splits").commit() as commit:
        return commit.write("splits", splits, partition_by=["split_no"])
