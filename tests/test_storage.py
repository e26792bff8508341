"""Tests for the shared workspace directory, the table store, and the strict file readers."""

import zipfile
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyframe import workspace
from tallyframe.sources.files import read_csv, read_json
from tallyframe.sources.filesystem import FileSystem
from tallyframe.sources.flight_json import FLIGHT_SCHEMA
from tallyframe.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_df,
    write_text_files,
    physical_plan,
    rows_of,
)


def make_mock_session(master: str, shared_dir: str | None = None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = shared_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


class TestSharedFolder:
    def test_uses_directory_from_session_config(self):
        spark = make_mock_session("yarn", "hdfs:///shared/")
        assert workspace.new_folder(spark, "report").startswith(
            "hdfs:///shared/report-"
        )

    def test_cluster_requires_checkpoint_directory(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.shared_folder(make_mock_session("yarn"))

    def test_local_mode_falls_back_to_temp_directory(self):
        assert Path(workspace.shared_folder(make_mock_session("local[2]"))).is_dir()


class TestStore:
    @pytest.fixture
    def store(self, spark, tmp_path):
        return Store(spark, tmp_path / "a store [1]")

    def test_reads_all_commits_or_only_latest(self, spark, store):
        store.publish({"numbers": spark.range(2)})
        store.publish({"numbers": spark.range(2, 3)})
        assert_same_rows(store.read_all("numbers"), [(0,), (1,), (2,)])
        assert_same_rows(store.read_latest("numbers"), [(2,)])

    def test_aborted_commit_is_not_visible_to_readers(self, spark, store):
        store.publish({"numbers": spark.range(1)})
        with pytest.raises(InterruptedError), store.commit() as commit:
            commit.write("numbers", spark.range(5))
            raise InterruptedError
        assert (
            rows_of(store.read_all("numbers"))
            == rows_of(store.read_latest("numbers"))
            == [(0,)]
        )

    def test_detects_concurrent_writer(self, spark, store):
        with pytest.raises(RuntimeError, match="another writer"), store.commit():
            store.publish({"numbers": spark.range(1)})
        assert len(store.commits()) == 1

    def test_commit_cost_does_not_grow_with_history(self, store, monkeypatch):
        monkeypatch.setattr("tallyframe.sources.store.COMMITS_PER_MARKER", 16)
        commits, call_counts = [], []
        for commit_id in range(70):
            with patch.object(
                FileSystem, "_locate", wraps=store.files._locate
            ) as locate_spy:
                with store.commit(commit_id) as commit:
                    commits.append(commit)
            call_counts.append(locate_spy.call_count)
        assert max(call_counts[60:]) == call_counts[5]
        assert store.commits() == commits and store.commits(since=47) == commits[47:]

    def test_read_fails_before_first_commit(self, store):
        with pytest.raises(FileNotFoundError):
            store.read_latest("numbers")

    def test_partitioned_tables_preserve_schema_and_support_pruning(self, spark, store):
        df = make_df(spark, [("007", 1), (None, 2)], "code string, units int")
        with store.commit() as commit:
            stored_df = commit.write("units", df, partition_by=["code"])
        assert stored_df.dtypes == df.dtypes
        assert_same_rows(stored_df, df)
        assert "PartitionFilters: [isnull(code" in physical_plan(
            stored_df.filter("code IS NULL")
        )


def test_scratch_table_is_deleted_on_context_exit(spark):
    with pytest.raises(InterruptedError), workspace.scratch_table(spark.range(3)) as df:
        table_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.exists() and df.count() == 3
        raise InterruptedError
    assert not table_dir.parent.exists() and table_dir.parents[1].exists()


def test_ship_package_is_idempotent(spark):
    for _ in range(2):
        workspace.ship_package(spark)
    (zip_uri,) = [
        path for path in spark.sparkContext.listFiles if path.endswith(".zip")
    ]
    assert (
        "tallyframe/workspace.py"
        in zipfile.ZipFile(zip_uri.removeprefix("file:")).namelist()
    )


class TestFileReaders:
    def test_csv_schema_is_inferred_across_glob(self, spark, tmp_path):
        files = {
            "a.csv": ["n,text", '1,"A\\""B"'],
            "b.csv": ["n,text", "2.5,"],
            "c.tmp": ["x"],
        }
        df = read_csv(spark, f"{write_text_files(tmp_path, files)}/*.csv")
        assert df.dtypes == [("n", "double"), ("text", "string")]
        assert_same_rows(df, [(1.0, 'A\\"B'), (2.5, None)])

    @pytest.mark.parametrize("lines", [["text,n", "1,2"], ["n,text", "many,x"]])
    def test_csv_read_fails_on_schema_mismatch(self, spark, tmp_path, lines):
        df = read_csv(
            spark, write_text_files(tmp_path, {"a.csv": lines}), "n int, text string"
        )
        with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
            df.collect()

    def test_json_preserves_metadata_and_enforces_required_fields(
        self, spark, tmp_path
    ):
        write_text_files(tmp_path, {"good.json": ['{"count":1}'], "bad.json": ["{}"]})
        valid_df = read_json(spark, f"{tmp_path}/good.json", FLIGHT_SCHEMA)
        assert valid_df.schema["count"].metadata == {"hello": "world"}
        assert rows_of(valid_df) == [(None, None, 1)]
        assert read_json(spark, f"{tmp_path}/*.json").dtypes == [("count", "bigint")]
        with pytest.raises(PySparkException, match="required field count"):
            read_json(spark, f"{tmp_path}/*.json", FLIGHT_SCHEMA).collect()
        flagged_df = read_json(
            spark, f"{tmp_path}/*.json", FLIGHT_SCHEMA, mark_missing="missing"
        )
        assert_same_rows(
            flagged_df.select("count", "missing"), [(1, None), (None, "count")]
        )
