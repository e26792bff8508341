"""Code distribution and memory management for operators that run Python on the executors."""

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

from tallyframe.workspace import ship_package

BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_executors(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless it is already set.

    By default Spark passes up to 64 MB of text per batch, and each task holds several copies off
    heap. The setting is not restored afterwards because results are evaluated lazily.
    """
    ship_package(spark)
    if not spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None):
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_unused_memory() -> None:
    """Release memory freed by earlier tasks to the operating system. Call this inside a task.

    Workers are reused, and memory freed by NumPy or Arrow is not available to Python objects.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
