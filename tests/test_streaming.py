"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.plans.catalog import get_reference_sql
from tallyframe.session import SHUFFLE_PARTITIONS
from tallyframe.sources.store import Commit, Store
from tallyframe.sources.tables import table_path
from tallyframe.streaming import jobs
from tallyframe.streaming.sinks import AppendSink, UpsertSink
from tests.support import assert_matches_sql, assert_same_rows, make_df

STATEFUL_JOBS = {
    "stream_distinct_lines": jobs.append_distinct_lines,
    "stream_daily_totals_upsert": jobs.upsert_daily_totals,
    "stream_customer_day_max": jobs.upsert_customer_days,
}
STREAMING_JOBS = {
    "stream_day_lines_append": lambda *args, **kwargs: jobs.append_lines(
        *args, **kwargs
    )["lines"],
    **STATEFUL_JOBS,
}


@pytest.fixture(scope="module")
def deliveries(awkward_data, tmp_path_factory) -> list[Path]:
    """Write the day_lines rows to four Parquet files in random order and return the paths."""
    lines = pq.read_table(table_path(awkward_data, "day_lines"))
    shuffled_indices = random.Random(8).sample(range(len(lines)), len(lines))
    files = [
        tmp_path_factory.mktemp("delivery") / f"{index}.parquet" for index in range(4)
    ]
    for index, file in enumerate(files):
        pq.write_table(lines.take(shuffled_indices[index::4]), file)
    return files


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_incremental_runs_match_reference(
    spark, awkward_data, deliveries, inbox, tmp_path, name
):
    def run_job(**options):
        return STREAMING_JOBS[name](
            spark, str(inbox), str(tmp_path / "output"), **options
        )

    assert run_job().isEmpty()
    for file in deliveries[:2]:
        shutil.copy(file, inbox)
    run_job(files_per_batch=1)
    for file in deliveries[2:]:
        os.utime(shutil.copy(file, inbox), (10**9, 10**9))
    run_job()
    assert_matches_sql(run_job(), awkward_data, get_reference_sql(name))


@pytest.mark.parametrize("name", STATEFUL_JOBS)
@pytest.mark.parametrize(
    ("owner", "step"),
    [(Commit, "write"), (AppendSink, "write_batch")],
    ids=["written", "committed"],
)
def test_recovers_from_mid_batch_failure(
    spark, awkward_data, deliveries, inbox, tmp_path, monkeypatch, name, owner, step
):
    for file in deliveries:
        shutil.copy(file, inbox)
    original_method, calls = getattr(owner, step), []

    def fail_after_second_call(*args):
        calls.append(original_method(*args))
        if len(calls) == 2:
            raise InterruptedError

    def run_job():
        return STATEFUL_JOBS[name](
            spark, str(inbox), str(tmp_path / "output"), files_per_batch=1
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, step, fail_after_second_call)
        run_job()
    assert_matches_sql(run_job(), awkward_data, get_reference_sql(name))


def test_defaults_to_one_state_partition_per_core_and_preserves_config(
    spark, small_data, tmp_path
):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS)
    original_conf = session.conf.getAll
    jobs.upsert_daily_totals(
        session, table_path(small_data, "day_lines"), str(tmp_path)
    )
    state_partitions = list(tmp_path.glob("_progress/state/0/[0-9]*"))
    assert len(state_partitions) == spark.sparkContext.defaultParallelism
    assert session.conf.getAll == original_conf


def test_lines_without_identifiers_are_quarantined(spark, awkward_data):
    quarantine_df = jobs.append_lines(spark, table_path(awkward_data, "day_lines"))[
        "quarantine"
    ]
    assert not quarantine_df.isEmpty()
    expected_sql = (
        "SELECT * FROM day_lines WHERE invoice_no IS NULL AND stock_code IS NULL"
    )
    assert_matches_sql(quarantine_df.drop("days_late"), awkward_data, expected_sql)


def test_upserts_replace_rows_across_snapshots(spark, tmp_path):
    sink = UpsertSink(Store(spark, tmp_path), "totals", ["shop"], 2)
    expected = {}
    batches = [{"a": 1, None: 1}, {"a": 2, "b": 1}, {None: 2}, {"b": None}]
    for batch_id, batch in enumerate(batches):
        sink.write_batch(
            make_df(spark, batch.items(), "shop string, units int"), batch_id
        )
        expected |= batch
        assert_same_rows(sink.read(), expected.items())
    scanned_commits = {Path(file).parent.name for file in sink.read().inputFiles()}
    assert len(scanned_commits) == 2


def test_sink_rejects_reset_batch_id_after_checkpoint_loss(spark, tmp_path):
    sink = AppendSink(Store(spark, tmp_path), "numbers")
    for batch_id in range(2):
        sink.write_batch(spark.range(1), batch_id)
    with pytest.raises(ValueError, match="next commit"):
        sink.write_batch(spark.range(1), 0)
