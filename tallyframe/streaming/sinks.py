"""Sinks that write streaming micro-batches to a store exactly once.

The batch ID is used as the commit number. Spark may replay the last batch after a restart, and
the replay is detected by its ID.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by

from tallyframe.sources.store import COMMIT, Commit, Store


@dataclass(frozen=True)
class AppendSink:
    """A sink that appends each micro-batch to a table."""

    store: Store
    table: str

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently. Pass this method to ``foreachBatch``."""
        if self.store.has_commit(batch_id) and not self.store.has_commit(batch_id + 1):
            # A replayed batch must still be fully consumed for Spark to commit its state.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.commit(batch_id) as commit:
            commit.write(self.table, self._rows_to_store(batch, commit))

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.store.read_all(self.table)

    def _rows_to_store(self, batch: DataFrame, commit: Commit) -> DataFrame:
        return batch


@dataclass(frozen=True)
class UpsertSink(AppendSink):
    """A sink that upserts each micro-batch into a table by key, using merge-on-read.

    Each batch writes only its own rows, and reads select the latest row per key. A full snapshot
    is written every ``batches_per_snapshot`` batches, so a read merges at most that many commits.
    """

    keys: Sequence[str]
    batches_per_snapshot: int = 16

    def read(self) -> DataFrame:
        commits = self._since_snapshot(self.store.commit_count())
        versions = self.store.read(self.table, commits)
        return versions.drop(COMMIT) if len(commits) == 1 else self._newest(versions)

    def _rows_to_store(self, batch: DataFrame, commit: Commit) -> DataFrame:
        if commit.number == 0 or commit.number % self.batches_per_snapshot:
            return batch
        prior_versions = self.store.read(
            self.table, self._since_snapshot(commit.number)
        )
        return self._newest(
            batch.withColumn(COMMIT, lit(commit.id)).unionByName(prior_versions)
        )

    def _since_snapshot(self, before: int) -> list[Commit]:
        last_number = max(before - 1, 0)
        return self.store.commits(
            last_number - last_number % self.batches_per_snapshot, before
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        columns = versions.drop(COMMIT).columns
        aggs = [
            max_by(name, COMMIT).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return versions.groupBy(*self.keys).agg(*aggs).select(*columns)
