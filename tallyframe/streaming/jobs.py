"""Streaming jobs that incrementally update tables from deliveries of invoice lines.

Each call ingests the files that have arrived at ``location`` since the last call with the same
``output``, and returns the stored table. The result is independent of arrival order, batch size,
late arrivals and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, current_timestamp, when

from tallyframe.functions.columns import row_count
from tallyframe.functions.retail import days_late, has_invoice_or_stock_code
from tallyframe.operators.nulls import drop_missing
from tallyframe.sources.outcomes import OUTCOME, RECORD, REJECTED, has_outcome
from tallyframe.sources.store import open_store
from tallyframe.streaming.deliveries import (
    FILES_PER_BATCH,
    run_available_now,
    read_deliveries,
)
from tallyframe.streaming.sinks import AppendSink, UpsertSink


def append_lines(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> dict[str, DataFrame]:
    """Append each line exactly once to ``lines`` or ``quarantine``, adding a ``days_late`` column.

    Lines with neither invoice number nor stock code are quarantined. Both tables are partitions
    of one file sink, so a single stateless stream commits them atomically without a shuffle.
    """
    output = open_store(spark, output, "delivered-lines").root
    derived_columns = {
        "days_late": days_late(),
        OUTCOME: when(has_invoice_or_stock_code(), RECORD).otherwise(REJECTED),
    }
    lines = read_deliveries(spark, location, files_per_batch).withColumns(
        derived_columns
    )
    path = f"{output}/lines"
    writer = (
        lines.writeStream.format("parquet").partitionBy(OUTCOME).option("path", path)
    )
    run_available_now(spark, writer, output)
    stored_lines = spark.read.schema(lines.schema).parquet(path)
    return {
        "lines": stored_lines.filter(has_outcome(RECORD)).drop(OUTCOME),
        "quarantine": stored_lines.filter(has_outcome(REJECTED)).drop(OUTCOME),
    }


def append_distinct_lines(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate and append invoice lines, no matter how late the duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a line to one task, whereas an aggregation
    combines them before the shuffle. A line is new if it was first and last seen in the same batch.
    """
    lines = read_deliveries(spark, location, files_per_batch).drop(
        "line_id", "file_day"
    )
    seen_lines = (
        lines.withColumn("batch_time", current_timestamp())
        .groupBy(*lines.columns)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
    new_lines = seen_lines.filter("first_seen = last_seen").select(*lines.columns)
    return _run_stream_to_sink(
        new_lines, AppendSink(open_store(spark, output, "distinct-lines"), "lines")
    )


def upsert_daily_totals(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the line count and total quantity per invoice day and country."""
    keys = ["day", "country"]
    lines = _with_day(read_deliveries(spark, location, files_per_batch))
    totals = lines.groupBy(*keys).agg(
        row_count().alias("line_count"), F.sum("quantity").alias("total_quantity")
    )
    return _run_stream_to_sink(
        totals, UpsertSink(open_store(spark, output, "daily-totals"), "totals", keys)
    )


def upsert_customer_days(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the line count and the maximum and average quantity per customer and invoice day."""
    keys = ["customer_id", "day"]
    lines = drop_missing(
        _with_day(read_deliveries(spark, location, files_per_batch)), names=keys
    )
    metrics = lines.groupBy(*keys).agg(
        row_count().alias("line_count"),
        F.max("quantity").alias("max_quantity"),
        avg("quantity").alias("avg_quantity"),
    )
    return _run_stream_to_sink(
        metrics, UpsertSink(open_store(spark, output, "customer-days"), "days", keys)
    )


def _with_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("day", col("invoice_time").cast("date"))


def _run_stream_to_sink(updates: DataFrame, sink: AppendSink) -> DataFrame:
    """Write a stream to a sink in update mode and return the sink's table."""
    spark = updates.sparkSession
    writer = updates.writeStream.outputMode("update").foreachBatch(sink.write_batch)
    run_available_now(spark, writer, sink.store.root)
    return (
        sink.read()
        if sink.store.has_commit(0)
        else spark.createDataFrame([], updates.schema)
    )
