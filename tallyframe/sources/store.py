"""Table storage with atomic commits, so readers see all of a run's output or none of it.

Each run writes plain Spark output to new directories and then creates a commit marker::

    <root>/<table>/commit=<number>-<id>/part-...
    <root>/_commits/<number>

Directories not referenced by a marker are never read, so an interrupted run leaves the store
unchanged, even on object storage. Markers are looked up by number, never listed, and each also
records the immediately preceding commits to reduce marker reads. Nothing is overwritten or
deleted. A store supports one writer at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyframe.session import run_concurrently
from tallyframe.sources.filesystem import FileSystem, escape_glob
from tallyframe.workspace import new_folder

COMMIT = "commit"
COMMITS_PER_MARKER = 100

_METADATA_FILE = "_table.json"

logger = logging.getLogger(__name__)


class Store:
    """Named tables under one root directory, written in numbered commits."""

    def __init__(self, spark: SparkSession, root: str, job: str = ""):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.job = job
        self.files = FileSystem(spark)

    def has_commit(self, number: int) -> bool:
        """Return whether the given commit has completed."""
        return self.files.is_file(self._marker(number))

    def commit_count(self) -> int:
        """Return the number of completed commits, using exponential search."""
        bound = 1
        while self.has_commit(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1), True, bound // 2, key=lambda n: not self.has_commit(n)
        )

    def commits(self, since: int = 0, before: int | None = None) -> list["Commit"]:
        """Return completed commits from ``since`` up to but excluding ``before``, oldest first."""
        commit_ids, end = [], self.commit_count() if before is None else before
        while end > since:
            commit_ids[:0] = (marker_commit_ids := self.read_marker(end - 1)["commits"])
            end -= len(marker_commit_ids)
        return [Commit(self, commit_id) for commit_id in commit_ids[since - end :]]

    def read_marker(self, number: int) -> dict:
        """Read a commit's marker: its ``job`` and the IDs of recent ``commits``, ending with it."""
        return json.loads(self.files.read(self._marker(number)))

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator["Commit"]:
        """Open a commit whose tables become visible atomically if the block exits without error."""
        if number is None:
            number = self.commit_count()
        elif self.has_commit(number) or (number and not self.has_commit(number - 1)):
            next_number = self.commit_count()
            raise ValueError(
                f"the next commit of {self.root} is {next_number}, not {number}"
            )
        commit = Commit(self, f"{number:010d}-{uuid.uuid4().hex}")
        yield commit
        if self.has_commit(number):
            raise RuntimeError(f"another writer has changed {self.root}; run again")
        prior_ids = (
            self.read_marker(number - 1)["commits"]
            if number % COMMITS_PER_MARKER
            else []
        )
        tmp_path = f"{self.root}/_commits/_{commit.id}"
        self.files.create(
            tmp_path, json.dumps({"job": self.job, "commits": [*prior_ids, commit.id]})
        )
        self.files.rename(tmp_path, self._marker(number))
        logger.info("stored commit %d in %s", commit.number, self.root)

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables in a single commit and read them back."""
        with self.commit() as commit:
            return commit.write_all(tables)

    def read_latest(self, table: str) -> DataFrame:
        """Read a full-refresh table from the latest commit."""
        return self.read(table, self.commits(max(self.commit_count() - 1, 0))).drop(
            COMMIT
        )

    def read_all(self, table: str) -> DataFrame:
        """Read an append-only table across all commits."""
        return self.read(table, self.commits()).drop(COMMIT)

    def read(self, table: str, commits: Sequence["Commit"]) -> DataFrame:
        """Read a table from ``commits``, with a ``commit`` column that sorts chronologically."""
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        paths = [commit.folder(table) for commit in commits]
        metadata = json.loads(self.files.read(f"{paths[-1]}/{_METADATA_FILE}"))
        schema = StructType.fromJson(metadata["schema"]).add(
            StructField(COMMIT, StringType())
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        df = reader.load([escape_glob(path) for path in paths], metadata["format"])
        return df if df.columns == schema.names else df.to(schema.toNullable())

    def _marker(self, number: int) -> str:
        return f"{self.root}/_commits/{number:010d}"


@dataclass(frozen=True)
class Commit:
    """The tables written to a store by a single run."""

    store: Store
    id: str

    @property
    def number(self) -> int:
        """The commit's zero-based sequence number."""
        return int(self.id.partition("-")[0])

    def folder(self, table: str) -> str:
        """Return a table's directory in this commit, for tools that read its files directly."""
        return f"{self.store.root}/{table}/{COMMIT}={self.id}"

    def write(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Write one table and read it back, so downstream steps don't recompute it."""
        if COMMIT in df.columns:
            raise ValueError(f"the column name {COMMIT!r} is taken by the store")
        path = self.folder(table)
        df.write.save(path, file_format, partitionBy=list(partition_by), **options)
        metadata = {"format": file_format, "schema": df.schema.jsonValue()}
        self.store.files.create(f"{path}/{_METADATA_FILE}", json.dumps(metadata))
        return self.store.read(table, [self]).drop(COMMIT)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and read them back."""
        stored = run_concurrently(
            self.store.spark, lambda item: self.write(*item), tables.items()
        )
        return dict(zip(tables, stored))

    def supersede(self, table: str) -> None:
        """Expose only this completed commit's version to direct readers of the table's directory.

        Other versions are archived in ``_earlier``, which such readers skip, and remain readable
        there.
        """
        fs = self.store.files
        table_dir = f"{self.store.root}/{table}"
        for name in fs.names_in(table_dir):
            if name.startswith(f"{COMMIT}=") and name != f"{COMMIT}={self.id}":
                fs.rename(f"{table_dir}/{name}", f"{table_dir}/_earlier/{name}")


def open_store(spark: SparkSession, root: str | None, job: str) -> Store:
    """Open a job's store at ``root``, defaulting to a new store in the cluster's shared directory.

    Raises ``ValueError`` if another job owns the store, since table names could collide.
    """
    store = Store(spark, root or new_folder(spark, job), job)
    if store.has_commit(0) and (owner := store.read_marker(0)["job"]) not in (job, ""):
        raise ValueError(
            f"{root} holds the tables of {owner!r}; give {job!r} a folder of its own"
        )
    return store
