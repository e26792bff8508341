"""Partitioning queries. Partition reports are computed from the written output."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.sort_keys import ascending
from tallyframe.operators import layout
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.ordering import sort_within_partitions
from tallyframe.reports.flights import DESTINATION
from tallyframe.sources.store import open_store
from tallyframe.sources.tables import read_table


def flight_sort_within_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort flight records by count within their input partitions.

    This avoids a shuffle and is enough to give each output file narrow count ranges. Each row
    includes its ``partition_no`` and its ``position`` within that partition.
    """
    records = layout.with_partition_id(read_table(spark, data_dir, "flight_counts"))
    return sort_within_partitions(records, [ascending("flight_count")])


def flight_partition_by_destination(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int = 5,
    merged_partitions: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Repartition by destination, coalesce, and report each destination's partition IDs.

    Records are written with one file per coalesced partition. Spark coalesces by data locality, so
    which partitions are merged can vary between runs. Use higher partition counts on a cluster;
    the output column names stay the same.
    """
    records = read_table(spark, data_dir, "flight_counts")
    repartitioned = layout.partition_by(records, [DESTINATION], partitions)
    with_ids = layout.with_partition_id(repartitioned, "partition_of_five")
    coalesced = layout.coalesce_partitions(with_ids, merged_partitions)
    with open_store(spark, output, "flights-by-destination").commit() as commit:
        stored = commit.write(
            "records", layout.with_partition_id(coalesced, "partition_of_two")
        )
    return count_rows(
        stored, [DESTINATION, "partition_of_five", "partition_of_two"], "records"
    )


def flight_rebalance_report(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Repartition the skewed flight records evenly and return the partition sizes.

    Records are written with one file per partition.
    """
    rebalanced = layout.rebalance(
        read_table(spark, data_dir, "flight_counts"), partitions
    )
    with open_store(spark, output, "flights-rebalanced").commit() as commit:
        stored = commit.write("records", layout.with_partition_id(rebalanced))
    return layout.partition_sizes(stored, partitions)


def line_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a surrogate key to every sales history line, including duplicates.

    IDs have gaps and depend on how the table is read, so write the result before referencing them.
    """
    return layout.with_row_ids(read_table(spark, data_dir, "invoice_lines"))
