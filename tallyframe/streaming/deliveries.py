"""Read delivered files as a stream and run streaming queries with the available-now trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.session import (
    SHUFFLE_PARTITIONS,
    scoped_settings,
    shuffle_partition_count,
)
from tallyframe.sources.filesystem import FileSystem
from tallyframe.sources.tables import TABLE_SCHEMAS

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
FILES_PER_BATCH = 1_000

# Lines can arrive arbitrarily late, so there is no watermark to evict state. RocksDB keeps the
# state off-heap, and each micro-batch checkpoints only its changelog to the shared directory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark ignores files with a timestamp more than a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def read_deliveries(
    spark: SparkSession, location: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a directory of incoming Parquet files, or a single file, with the declared schema."""
    location = str(location)
    if FileSystem(spark).is_file(location):
        # The file source accepts only directories and globs, so express a single file as a glob.
        parent, separator, name = location.rpartition("/")
        location = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS["day_lines"]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(location)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output: str
) -> None:
    """Process all data that has arrived since the last run for ``output``, then stop.

    Progress and state are checkpointed under ``output``. The first run permanently fixes the
    number of state partitions. Settings already configured on the session take precedence.
    """
    settings = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS: str(shuffle_partition_count(spark)),
    }
    unset = {
        key: value for key, value in settings.items() if not spark.conf.get(key, None)
    }
    writer = writer.option("checkpointLocation", f"{output}/_progress").trigger(
        availableNow=True
    )
    with scoped_settings(spark, unset):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
