"""Helpers for Spark session creation, configuration and job submission."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column operation more than doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many reports exceed Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_MAX_CONCURRENT_JOBS = 8
_MIN_ROWS_PER_TASK = 20_000
_MIN_TASKS = 8


def build_session(
    app_name: str = "tallyframe",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit.

    ``settings`` override ``DEFAULT_SETTINGS``. The library also works with externally created
    sessions; results don't depend on these settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partition_count(spark: SparkSession, rows: int | None = None) -> int:
    """Return the number of shuffle partitions, reduced when ``rows`` is small.

    Uses the session's configured value. If unset, local mode uses one partition per core.
    """
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = aqe_partitions or spark.conf.get(SHUFFLE_PARTITIONS, None)
    if not configured and is_local_mode(spark):
        configured = spark.sparkContext.defaultParallelism
    num_partitions = int(configured or spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        num_partitions
        if rows is None
        else min(num_partitions, max(rows // _MIN_ROWS_PER_TASK, _MIN_TASKS))
    )


def bounded_partition_count(
    spark: SparkSession, num_rows: int, max_rows_per_task: int
) -> int:
    """Return a partition count that keeps cores busy without exceeding ``max_rows_per_task``."""
    parallelism = min(
        shuffle_partition_count(spark, num_rows), spark.sparkContext.defaultParallelism
    )
    return parallelism * max(math.ceil(num_rows / (parallelism * max_rows_per_task)), 1)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run ``action`` on each item in a thread pool so straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
