"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tallyframe.cli import JOBS, main
from tallyframe.plans.catalog import QUERIES
from tallyframe.sources.store import Store
from tests.awkward_tables import HEADER
from tests.support import write_text_files, rows_of


def test_list_command_describes_every_query_and_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines[::2]] == [*QUERIES, *JOBS]
    assert all(description.endswith(".") for description in lines[1::2])


def test_docs_cover_every_query_and_job():
    root = Path(__file__).parents[1]
    catalog = (root / "docs" / "queries.md").read_text("utf-8")
    readme = (root / "README.md").read_text("utf-8")
    assert re.findall(r"^### (\w+)", catalog, re.MULTILINE) == list(QUERIES)
    assert [job for job in JOBS if f"`{job}`" not in readme] == []


def test_query_accepts_options_and_saves_result(spark, small_data, tmp_path):
    options = ["--option", "levels=[3]", "--save", str(tmp_path)]
    main(["query", "daily_country_rollup", small_data, *options])
    assert rows_of(spark.read.parquet(f"{tmp_path}/result").select("level")) == [(3,)]


def test_job_writes_tables_to_output_directory(spark, tmp_path, capsys):
    landing_dir = write_text_files(
        tmp_path / "landing", {"monday.csv": [HEADER, "1,A,JUG,2,,2.5,,"]}
    )
    main(["job", "load_days", landing_dir, "--output", str(tmp_path / "store")])
    assert "monday.csv" in capsys.readouterr().out
    assert rows_of(Store(spark, tmp_path / "store").read_all("ledger")) == [
        ("monday.csv", 1, 1, 0)
    ]


def test_rejects_unknown_option(small_data, capsys):
    with pytest.raises(SystemExit):
        main(["query", "flight_limit", small_data, "--option", "rows=3"])
    assert "takes ['count']" in capsys.readouterr().err
