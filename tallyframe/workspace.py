"""Shared working storage that is accessible to all executors and survives executor loss."""

import gc
import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import is_local_mode
from tallyframe.sources.filesystem import FileSystem, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PACKAGE_ARCHIVE = f"{__package__}.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as a compressed table in the shared directory and delete it on exit.

    Use this for large intermediate results whose storage must be freed before the job ends.
    Any result needed after the block must be checkpointed or written inside it.
    """
    spark = df.sparkSession
    with FileSystem(spark).temporary_folder(
        shared_folder(spark), "scratch"
    ) as scratch_dir:
        df.write.parquet(f"{scratch_dir}/table", compression="zstd")
        yield spark.read.schema(df.schema).parquet(escape_glob(f"{scratch_dir}/table"))


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of completed jobs' shuffle files instead of waiting up to 30 minutes.

    Spark retains shuffle files until their query plans are garbage collected. Its event queue
    holds a reference to the latest plan, so an empty query is run first to replace it.
    """
    spark.range(0).collect()
    gc.collect()
    spark._jvm.System.gc()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was submitted with the application."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if any(path.endswith(f"/{_PACKAGE_ARCHIVE}") for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = f"{new_folder(spark, 'package')}/{_PACKAGE_ARCHIVE}"
        FileSystem(spark).create(path, buffer.getvalue())
        sc.addPyFile(path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
