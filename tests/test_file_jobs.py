"""Tests for file jobs on real directories, covering side outputs, reloading and resuming.

All files written by these tests, including the malformed lines, are synthetic.
"""

import json
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyframe.jobs import day_files, flight_files, history_files
from tallyframe.plans import landed_files
from tallyframe.plans.catalog import QUERIES, get_reference_sql
from tallyframe.session import scoped_settings
from tallyframe.sources.landing import DirectoryLandingZone, open_landing_zone
from tallyframe.sources.store import Commit, Store
from tallyframe.sources.tables import table_path
from tests.awkward_tables import HEADER, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_text_files,
    rows_of,
)

FILE_BASED_JOBS = {
    "flight_files_report": lambda *args: flight_files.report_flights(*args)[
        "yearly_figures"
    ],
    "flight_files_infer_schema": flight_files.infer_flight_schema,
    "day_files_prepare": lambda *args: day_files.prepare_days(*args)["prepared_lines"],
    "day_files_load": lambda *args: day_files.load_days(*args, commits=2).records(),
    "day_files_infer_schema": day_files.infer_day_schemas,
    "day_files_type_drift": day_files.find_type_drift,
    "history_files_report": lambda *args: history_files.report_history(*args)["totals"],
    "history_files_load": lambda *args: history_files.load_history(*args).ledger(),
}
LINE_TABLES = {
    "flight": "flight_json_lines",
    "day": "day_csv_lines",
    "history": "history_csv_lines",
}


def write_source_files(data_dir: str, table_name: str, output_dir) -> str:
    """Reconstruct the source files from a table of packed lines."""
    files = defaultdict(list)
    for _, name, line in sorted(
        rows_of(pq.read_table(table_path(data_dir, table_name)))
    ):
        files[name].append(line)
    return write_text_files(output_dir, files)


def day_line(invoice: int, quantity: object = 1) -> str:
    return f'{invoice},A,"JUG, 7""",{quantity},2011-01-02 03:04:05,2.5,9.0,Velmora'


@pytest.mark.parametrize("name", FILE_BASED_JOBS)
def test_directory_input_matches_packed_input(spark, awkward_data, tmp_path, name):
    landing_dir = write_source_files(
        awkward_data, LINE_TABLES[name.split("_")[0]], tmp_path
    )
    assert_matches_sql(
        FILE_BASED_JOBS[name](spark, landing_dir), awkward_data, get_reference_sql(name)
    )


def test_line_ids_are_unique_and_increase_within_each_file(spark, tmp_path):
    files = {"a.csv": ["1", "2", "3"], "deep/er/b.csv": ["1", "2"], "empty.csv": []}
    landing_zone = open_landing_zone(
        spark, write_text_files(tmp_path / "in [box]", files), "*.csv"
    )
    lines = sorted(rows_of(landing_zone.lines()))
    assert len({line_id for line_id, _, _ in lines}) == 5
    assert {
        name: [text for _, file, text in lines if file == name] for name in files
    } == files
    assert_same_rows(landing_zone.file_names(), [(name,) for name in files])


def test_accepts_single_file_as_input_path(spark, tmp_path):
    write_text_files(
        tmp_path, {"2011-01-02.csv": [HEADER, day_line(1)], "other.csv": [day_line(2)]}
    )
    loaded = day_files.load_days(spark, f"{tmp_path}/2011-01-02.csv", commits=2)
    assert rows_of(loaded.ledger()) == [("2011-01-02.csv", 1, 1, 0)]


class TestLoads:
    def test_loads_only_new_files(self, spark, tmp_path):
        landing_dir = tmp_path / "landing"
        output_dir = str(tmp_path / "store")
        write_text_files(
            landing_dir,
            {"a.csv": [HEADER, day_line(1), day_line(1), day_line(2, "many"), ""]},
        )
        day_files.load_days(spark, str(landing_dir), output_dir)
        assert (
            len(
                day_files.load_days(spark, str(landing_dir), output_dir).store.commits()
            )
            == 1
        )

        write_text_files(
            landing_dir,
            {"later/a.csv": [day_line(3)], "void.csv": [], "b.csv.tmp": ["x"]},
        )
        loaded = day_files.load_days(spark, str(landing_dir), output_dir)
        assert_same_rows(
            loaded.records().select("invoice_no"), [("1",), ("1",), ("3",)]
        )
        assert rows_of(loaded.quarantine()) == [
            ("a.csv", day_line(2, "many"), "quantity")
        ]
        expected_ledger = [
            ("a.csv", 2, 2, 1),
            ("later/a.csv", 1, 0, 0),
            ("void.csv", 0, 0, 0),
        ]
        assert_same_rows(loaded.ledger(), expected_ledger)

    def test_loads_backlog_in_bounded_batches(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(DirectoryLandingZone, "files_per_batch", 2)
        landing_dir = write_text_files(
            tmp_path, {f"{n}.csv": [day_line(n)] for n in range(5)}
        )
        store = day_files.load_days(spark, landing_dir).store
        assert [
            store.read("ledger", [commit]).count() for commit in store.commits()
        ] == [2, 2, 1]

    def test_rejects_output_directory_of_another_job(self, spark, tmp_path):
        landing_dir = write_text_files(tmp_path / "landing", {"a.csv": [day_line(1)]})
        loaded = day_files.load_days(spark, landing_dir)
        with pytest.raises(ValueError, match="holds the tables of 'day-load'"):
            history_files.load_history(spark, landing_dir, loaded.store.root)
        assert len(loaded.store.commits()) == 1

    def test_reloading_packed_lines_is_idempotent(self, spark, small_data, tmp_path):
        for _ in range(2):
            records = landed_files.day_files_load(
                spark, small_data, output=str(tmp_path)
            )
        assert_matches_sql(records, small_data, landed_files.DAY_FILES_LOAD_SQL)

    @pytest.mark.parametrize("packed", [True, False], ids=["packed", "folder"])
    def test_resumes_interrupted_load(
        self, spark, awkward_data, tmp_path, monkeypatch, packed
    ):
        input_path = table_path(awkward_data, "history_csv_lines")
        if not packed:
            input_path = write_source_files(
                awkward_data, "history_csv_lines", tmp_path / "landing"
            )
        output_dir = str(tmp_path / "store")
        original_write = Commit.write

        def fail_on_second_ledger_write(commit, table, *args, **kwargs):
            if (commit.number, table) == (1, "ledger"):
                raise InterruptedError
            return original_write(commit, table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Commit, "write", fail_on_second_ledger_write)
            history_files.load_history(spark, input_path, output_dir, commits=3)
        assert len(Store(spark, output_dir).commits()) == 1

        loaded = history_files.load_history(spark, input_path, output_dir)
        assert_matches_sql(
            loaded.ledger(), awkward_data, landed_files.HISTORY_FILES_LOAD_SQL
        )
        assert_same_rows(
            loaded.records(), history_files.load_history(spark, input_path).records()
        )

    def test_flight_load_preserves_metadata_and_quarantines_invalid_lines(
        self, spark, tmp_path
    ):
        lines = ['{"count":3}', '{"DEST_COUNTRY_NAME":"A"}', '{"count":"3"}', " "]
        loaded = flight_files.load_flights(
            spark, write_text_files(tmp_path, {"x-summary.json": lines})
        )
        assert rows_of(loaded.records()) == [("x-summary.json", None, None, 3)]
        quarantine = loaded.quarantine().select("raw_line", "status")
        assert_same_rows(quarantine, [(lines[1], "no_count"), (lines[2], "malformed")])
        parquet_df = spark.read.parquet(loaded.store.commits()[0].folder("lines"))
        for records in (loaded.records(), parquet_df):
            assert records.schema["flight_count"].metadata == {"hello": "world"}


class TestTables:
    @pytest.mark.parametrize(
        ("job", "packed", "query"),
        [
            (flight_files.build_flight_table, "flight_json_lines", "route_year_pivot"),
            (day_files.build_day_table, "day_csv_lines", "stream_day_lines_append"),
            (
                history_files.build_history_table,
                "history_csv_lines",
                "daily_country_pivot",
            ),
        ],
    )
    def test_queries_run_on_tables_built_from_directories(
        self, spark, small_data, tmp_path, job, packed, query
    ):
        tables_dir = str(tmp_path / "tables")
        assert not job(
            spark,
            write_source_files(small_data, packed, tmp_path / "landing"),
            tables_dir,
        ).isEmpty()
        assert_matches_sql(
            QUERIES[query](spark, tables_dir), tables_dir, get_reference_sql(query)
        )

    @pytest.mark.parametrize("split_bytes", ["100", "128m"])
    def test_assigns_line_ids_by_file_and_position(self, spark, tmp_path, split_bytes):
        invoices_by_file = {
            "b/2010-12-01.csv": [1],
            "a/2010-12-02.csv": [2, 3, 4],
            "c/today.csv": [12],
        }
        invoices_by_file["a/2010-12-03.csv"] = range(5, 12)
        files = {
            name: list(map(day_line, invoices))
            for name, invoices in invoices_by_file.items()
        }
        landing_dir = write_text_files(tmp_path / "landing", files)
        with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            table = day_files.build_day_table(spark, landing_dir, str(tmp_path))
        assert_same_rows(
            table.select("line_id", "invoice_no"), [(n, str(n)) for n in range(1, 12)]
        )
        quarantine = pq.read_table(table_path(tmp_path, "day_lines_quarantine"))
        assert rows_of(quarantine) == [(12, "c/today.csv", day_line(12), "file_day")]

    def test_does_not_overwrite_existing_table(self, spark, tmp_path):
        landing_dir = write_text_files(
            tmp_path / "landing", {"2011-01-02.csv": [day_line(1)]}
        )
        table = day_files.build_day_table(spark, landing_dir, str(tmp_path))
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            day_files.build_day_table(spark, landing_dir, str(tmp_path))
        assert rows_of(table.select("file_day", "invoice_no")) == [
            (date(2011, 1, 2), "1")
        ]


class TestReports:
    def test_flight_side_outputs(self, spark, tmp_path):
        records = [{"ORIGIN_COUNTRY_NAME": "A", "count": count} for count in range(8)]
        records.append({"ORIGIN_COUNTRY_NAME": "Croatia", "count": 1})
        landing_dir = write_text_files(
            tmp_path, {"2015-summary.json": list(map(json.dumps, records))}
        )
        reports = flight_files.report_flights(spark, landing_dir, view="flights_seen")
        assert_same_rows(
            reports["rare_records"], [(None, "A", 0, 2015), (None, "A", 1, 2015)]
        )
        top_counts = reports["largest_counts"].select("position", "flight_count")
        assert_same_rows(top_counts, [(rank, 8 - rank) for rank in range(1, 7)])
        assert spark.table("flights_seen").count() == 9
        assert not spark.catalog.isCached("flights_seen")

    def test_day_side_outputs(self, spark, tmp_path):
        lines = [HEADER, day_line(1, 2), day_line(1, 4), ",,,,,,,"]
        landing_dir = write_text_files(tmp_path, {"a.csv": lines})
        tables = day_files.prepare_days(spark, landing_dir)
        message = '{"InvoiceNo":"1","Description":"JUG, 7\\""}'
        assert rows_of(tables["messages"]) == [(message,), (message,)]
        summary = {row[0]: row[1:3] for row in rows_of(tables["column_summary"])}
        assert len(summary) == 8 and summary["quantity"] == (2, 3.0)
        assert spark.sql("SELECT sum(quantity) FROM day_records").first()[0] == 6

    def test_history_reports_match_sql_over_loaded_records(
        self, spark, medium_data, tmp_path
    ):
        tables = history_files.report_history(
            spark, table_path(medium_data, "history_csv_lines")
        )
        write_table(
            tmp_path,
            "invoice_lines",
            rows_of(spark.table("history_records").drop("day")),
        )
        queries = {
            "invoice_line_counts": "invoice_customer_counts",
            "invoice_statistics": "invoice_quantity_stats",
            "customer_day_ranks": "customer_day_ranking",
            "daily_rollup": "daily_country_rollup",
            "daily_cube": "daily_country_cube",
        }
        for table, query in queries.items():
            assert_matches_sql(tables[table], str(tmp_path), get_reference_sql(query))
        labels = ["usa", "velmora", "st_orrivan"]
        pivot_columns = [
            f"{label}_{measure}"
            for label in labels
            for measure in ("quantity", "price")
        ]
        pivot_df = tables["daily_pivot"].select("day", *pivot_columns)
        assert_matches_sql(
            pivot_df, str(tmp_path), get_reference_sql("daily_country_pivot")
        )
