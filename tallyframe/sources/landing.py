"""Read landing zone text files as rows of ``line_id``, ``file_name`` and ``raw_line``.

The files are stored either in a directory tree or as a Parquet table with one row per line. Jobs
use the same interface for both. ``file_name`` is relative to the landing zone root, and
``line_id`` is unique and increases monotonically within a file.
"""

import re
import sys
from abc import ABC, abstractmethod
from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    instr,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from tallyframe.functions.columns import row_count
from tallyframe.functions.sort_keys import ascending
from tallyframe.operators.joins import lookup_join
from tallyframe.operators.windows import with_window_metrics, running_sum
from tallyframe.sources.filesystem import FileSystem, escape_glob
from tallyframe.sources.tables import FILE_LINES_SCHEMA
from tallyframe.workspace import checkpoint


class LandingZone(ABC):
    """The files at one location whose names match a glob pattern."""

    # Maximum number of files per call to :meth:`lines_of`.
    files_per_batch = sys.maxsize

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return the lines of all files."""

    @abstractmethod
    def file_names(self) -> DataFrame:
        """Return the distinct ``file_name`` values."""

    @abstractmethod
    def lines_of(self, file_names: DataFrame) -> DataFrame:
        """Return the lines of the given files."""

    def numbered_lines(self) -> DataFrame:
        """Return :meth:`lines` with deterministic IDs that are safe to persist."""
        return self.lines()

    def fits_one_batch(self) -> bool:
        """Return whether there are at most ``files_per_batch`` files."""
        return True


def open_landing_zone(spark: SparkSession, location: str, pattern: str) -> LandingZone:
    """Open the files at or recursively under ``location`` whose basename matches ``pattern``.

    The glob pattern supports ``*``, ``?`` and character classes like ``[0-9]``. A location that
    ends in ``.parquet`` is read as a table of lines.
    """
    location = str(location).rstrip("/")
    zone_class = (
        ParquetLandingZone if location.endswith(".parquet") else DirectoryLandingZone
    )
    return zone_class(spark, location, pattern)


def file_basename() -> Column:
    """Return ``file_name`` without its directory path."""
    return substring_index("file_name", "/", -1)


class DirectoryLandingZone(LandingZone):
    """Files in a directory tree, listed once. Spark ignores names starting with ``_`` or ``.``."""

    files_per_batch = 10_000

    def __init__(self, spark: SparkSession, location: str, pattern: str):
        fs = FileSystem(spark)
        self._spark = spark
        self._root = (dirname(location) or ".") if fs.is_file(location) else location
        self._root_address = fs.address(self._root).rstrip("/") + "/"
        self._text = self._read([location], pathGlobFilter=pattern)

    def lines(self) -> DataFrame:
        return self._as_lines(self._text)

    def file_names(self) -> DataFrame:
        # Spark's own file listing needs no scan, includes empty files, and stays in the JVM.
        jvm = self._spark._jvm
        urls = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._text._jdf.inputFiles()
        )
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        listing = self._spark._jsparkSession.createDataset(urls, string_encoder).toDF()
        return DataFrame(listing, self._spark).select(self._file_name(col("value")))

    def lines_of(self, file_names: DataFrame) -> DataFrame:
        paths = [f"{self._root}/{row.file_name}" for row in file_names.collect()]
        return self._as_lines(self._read(paths)) if paths else self.lines().limit(0)

    def numbered_lines(self) -> DataFrame:
        """Number lines from 1, ordered by file basename, then directory, then position in the file.

        Lines are counted per file split, and each split is offset by the number of preceding lines.
        """
        split_keys = ["file_name", "_start"]
        lines = checkpoint(
            self.lines().withColumn("_start", col("_metadata.file_block_start"))
        )
        aggs = F.max("line_id").alias("_last"), row_count().alias("_lines")
        splits = checkpoint(
            lines.groupBy(*split_keys).agg(*aggs).withColumn("_own", file_basename())
        )
        sort_keys = [ascending(name) for name in ("_own", *split_keys)]
        cumulative = with_window_metrics(
            splits, [], sort_keys, {"_through": running_sum("_lines")}
        )
        offsets = cumulative.select(
            *split_keys, expr("_through - _last").alias("_shift")
        )
        with_offsets = lookup_join(lines, offsets, split_keys)
        return with_offsets.selectExpr(
            "line_id + _shift AS line_id", "file_name", "raw_line"
        )

    def fits_one_batch(self) -> bool:
        return len(self._text._jdf.inputFiles()) <= self.files_per_batch

    def _read(self, paths: Sequence[str], **options: str) -> DataFrame:
        globs = [escape_glob(path) for path in paths]
        return self._spark.read.text(globs, recursiveFileLookup=True, **options)

    def _as_lines(self, text_df: DataFrame) -> DataFrame:
        return text_df.select(
            monotonically_increasing_id().alias("line_id"),
            self._file_name(col("_metadata.file_path")),
            col("value").alias("raw_line"),
        )

    def _file_name(self, url: Column) -> Column:
        """Return the relative path. This runs per line, so only URL-encoded names are decoded."""
        name = substr(url, instr(url, self._root_address) + len(self._root_address))
        decoded = url_decode(replace(name, lit("+"), lit("%2B")))
        return when(url.contains("%"), decoded).otherwise(name).alias("file_name")


class ParquetLandingZone(LandingZone):
    """Files stored in a Parquet table with one row per line."""

    def __init__(self, spark: SparkSession, path: str, pattern: str):
        # A filter on the pattern's literal suffix can be pushed down to the scan.
        matches_pattern = col("file_name").endswith(re.split(r"[*?\]]", pattern)[-1])
        if not re.fullmatch(r"\*[^*?\[]*", pattern):
            matches_pattern &= file_basename().rlike(_glob_as_regex(pattern))
        self._lines = (
            spark.read.schema(FILE_LINES_SCHEMA).parquet(path).filter(matches_pattern)
        )

    def lines(self) -> DataFrame:
        return self._lines

    def file_names(self) -> DataFrame:
        return self._lines.select("file_name").distinct()

    def lines_of(self, file_names: DataFrame) -> DataFrame:
        matched_lines = lookup_join(self._lines, file_names, ["file_name"], "left_semi")
        return matched_lines.select(*self._lines.columns)


def _glob_as_regex(pattern: str) -> str:
    def translate(token: re.Match) -> str:
        if len(token[0]) > 1:
            return token[0].replace("[!", "[^")
        return {"*": ".*", "?": "."}.get(token[0], re.escape(token[0]))

    return r"(?s)\A" + re.sub(r"\[[^\]]+\]|.", translate, pattern) + r"\z"
