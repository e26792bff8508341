"""Exactly-once incremental loading of files from a landing zone.

A commit holds the records and rejected lines of a batch of files, plus one ledger row per file.
All three are committed atomically, so the ledger lists exactly the loaded files even after an
interrupted run. Files are identified by name and must not change once landed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from tallyframe.functions.sort_keys import ascending
from tallyframe.operators.rowsets import union_by_name
from tallyframe.operators.windows import with_window_metrics, row_number
from tallyframe.sources.landing import LandingZone
from tallyframe.sources.outcomes import OUTCOME, RECORD, REJECTED, SKIPPED, has_outcome
from tallyframe.sources.store import Store
from tallyframe.workspace import checkpoint

_LINES_TABLE = "lines"
_LEDGER_TABLE = "ledger"
# The columns that explain a rejection: CSV lines have a reason, and JSON lines a status.
_QUARANTINE_COLUMNS = ("raw_line", "reason", "status")


@dataclass(frozen=True)
class LoadedFiles:
    """The tables from all loads into a store. Records and quarantine are separate partitions."""

    store: Store

    def lines(self) -> DataFrame:
        """Return both records and rejected lines, with their ``outcome``."""
        return self.store.read_all(_LINES_TABLE).filter(~has_outcome(SKIPPED))

    def records(self) -> DataFrame:
        """Return the typed records with their source file name."""
        return (
            self.lines().filter(has_outcome(RECORD)).drop(OUTCOME, *_QUARANTINE_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file name, raw text and rejection reason."""
        rejected = self.lines().filter(has_outcome(REJECTED))
        quarantine_columns = [
            name for name in _QUARANTINE_COLUMNS if name in rejected.columns
        ]
        return rejected.select("file_name", *quarantine_columns)

    def ledger(self) -> DataFrame:
        """Return a row per file; ``records`` + ``skipped`` + ``rejected`` is its line count."""
        return self.store.read_all(_LEDGER_TABLE)


def load_new_files(
    landing: LandingZone,
    store: Store,
    validate: Callable[[DataFrame], DataFrame],
    *,
    figures: Sequence[Column] = (),
    commits: int = 1,
) -> LoadedFiles:
    """Load the files that are not yet in the ledger.

    ``validate`` adds typed columns and an ``outcome`` to the lines, and ``figures`` are additional
    aggregates for the ledger. More ``commits`` mean less reprocessing after an interruption; a
    large backlog of physical files is automatically split into additional commits.
    """
    if commits < 1:
        raise ValueError("a load needs at least one commit")
    for file_names, lines in _iter_pending_batches(landing, store, commits):
        parsed = validate(lines.select("file_name", "raw_line"))
        parsed = parsed.withColumn(
            "raw_line", when(has_outcome(REJECTED), col("raw_line"))
        )
        with store.commit() as commit:
            stored_lines = commit.write(_LINES_TABLE, parsed, partition_by=[OUTCOME])
            commit.write(
                _LEDGER_TABLE, _build_ledger(stored_lines, file_names, figures)
            )
    return LoadedFiles(store)


def _iter_pending_batches(
    landing: LandingZone, store: Store, num_batches: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the names and lines of pending files, in batches ordered by file name."""
    pending = landing.file_names()
    is_first_load = not store.has_commit(0)
    if not is_first_load:
        pending = checkpoint(
            pending.join(store.read_all(_LEDGER_TABLE), "file_name", "left_anti")
        )
    elif (num_batches == 1 and landing.fits_one_batch()) or pending.isEmpty():
        yield pending, landing.lines()
        return
    if not (num_files := pending.count()):
        return
    order = [ascending("file_name")]
    metrics = {"place": row_number()}
    numbered = checkpoint(
        with_window_metrics(pending, [], order, metrics, largest_group=num_files)
    )
    size = min(ceil(num_files / num_batches), landing.files_per_batch)
    for start in range(1, num_files + 1, size):
        file_names = numbered.filter(
            col("place").between(start, start + size - 1)
        ).drop("place")
        yield file_names, landing.lines_of(file_names)


def _build_ledger(
    lines: DataFrame, file_names: DataFrame, metrics: Sequence[Column]
) -> DataFrame:
    """Aggregate the written lines per file; the union with ``file_names`` includes empty files."""
    by_file = union_by_name([lines, file_names]).groupBy("file_name")
    return by_file.agg(
        count_if(has_outcome(RECORD)).alias("records"),
        *metrics,
        count_if(has_outcome(SKIPPED)).alias("skipped"),
        count_if(has_outcome(REJECTED)).alias("rejected"),
    )
