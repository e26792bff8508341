"""Property tests for queries without an exact expected result, and tests for side outputs."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyframe.jobs.messages import load_messages
from tallyframe.operators import sampling
from tallyframe.operators.pivots import pivot_column_name
from tallyframe.plans.catalog import QUERIES, get_reference_sql
from tallyframe.plans.sql_fragments import DATED_HISTORY
from tallyframe.sources.store import Store
from tallyframe.sources.tables import read_table, table_path
from tests.support import assert_matches_sql, assert_same_rows, rows_of, run_sql


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, data):
    """Run a query by name and return its rows."""
    return lambda name, **options: rows_of(QUERIES[name](spark, data, **options))


@pytest.fixture
def sql(data):
    """Run SQL over the same tables and return its rows."""
    return lambda statement: rows_of(run_sql(data, statement))


@pytest.fixture
def flights(sql) -> list[tuple]:
    return sql("FROM flight_counts")


def assert_sample_fraction(sample_size: int, total: int, fraction: float) -> None:
    assert abs(sample_size - total * fraction) <= 2.5 * math.sqrt(total)


def assert_sample_fraction_per_year(
    sample: list[tuple], rows: list[tuple], fraction: float
) -> None:
    assert_sample_fraction(len(sample), len(rows), fraction)
    sample_counts = Counter(row[3] for row in sample)
    for year, total in Counter(row[3] for row in rows).items():
        assert_sample_fraction(sample_counts[year], total, fraction)


def assert_approx_quantile(
    estimate: float, sorted_values: list[float], probability: float
) -> None:
    left = bisect_left(sorted_values, estimate)
    right = bisect_right(sorted_values, estimate)
    assert left < right
    assert left <= math.ceil((probability + 0.05) * len(sorted_values))
    assert right >= math.floor((probability - 0.05) * len(sorted_values))


def nulls_first(*values) -> list:
    return [(value is not None, value) for value in values]


class TestSampling:
    def test_sample_is_reproducible_and_keeps_about_half(self, run, flights):
        sample = run("flight_sample")
        assert Counter(sample) <= Counter(flights)
        assert_sample_fraction_per_year(sample, flights, 0.5)
        assert sample == run("flight_sample") != run("flight_sample", seed=1)

    def test_bootstrap_samples_with_replacement(self, run, flights):
        sample = run("flight_bootstrap_sample")
        assert set(sample) < set(flights) and Counter(sample) - Counter(flights)
        assert abs(len(sample) - len(flights)) <= 5 * math.sqrt(len(flights))

    def test_samples_whole_invoices_regardless_of_partitioning(
        self, spark, data, run, sql
    ):
        sample = run("invoice_key_sample")
        lines = sql("FROM invoice_lines")
        sampled_keys = {row[0] for row in sample}
        assert None not in sampled_keys
        assert_sample_fraction(
            len(sampled_keys), len({row[0] for row in lines} - {None}), 0.5
        )
        assert_same_rows(sample, [row for row in lines if row[0] in sampled_keys])
        shuffled_df = read_table(spark, data, "invoice_lines").repartition(
            7, "quantity"
        )
        assert_same_rows(sampling.sample_keys(shuffled_df, ["invoice_no"], 0.5), sample)

    def test_splits_are_written_separately_and_cover_input(
        self, run, flights, tmp_path
    ):
        rows = run("flight_random_split", output=str(tmp_path))
        assert_same_rows([row[:4] for row in rows], flights)
        assert_same_rows(rows, run("flight_random_split"))
        first_split = [row[:4] for row in rows if row[4] == 0]
        assert_sample_fraction_per_year(first_split, flights, 0.25)
        (split_dir,) = tmp_path.glob("splits/*/split_no=0")
        assert_same_rows(pq.read_table(split_dir, partitioning=None), first_split)

    def test_splits_are_disjoint_after_shuffle(self, spark):
        splits = sampling.split_rows(spark.range(9000).repartition(5), [1, 0, 2])
        first, empty, second = map(rows_of, splits)
        assert (
            sorted(first + second) == [(number,) for number in range(9000)]
            and not empty
        )
        assert_sample_fraction(len(first), 9000, 1 / 3)


class TestOrder:
    def test_row_numbers_are_consecutive_in_sort_order(self, run, sql, flights):
        rows = sorted(run("flight_total_order"), key=lambda row: row[0])
        assert [row[0] for row in rows] == list(range(1, len(flights) + 1))
        assert [row[1:4:2] for row in rows] == sql(
            "SELECT dest_country_name, flight_count FROM flight_counts "
            "ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"
        )
        assert_same_rows([row[1:] for row in rows], flights)

    def test_top_records_have_largest_counts(self, run, flights):
        rows = run("top_flight_counts")
        counts = sorted((row[2] for row in flights if row[2] is not None), reverse=True)
        assert [row[::3] for row in rows] == list(enumerate(counts[:6], start=1))
        assert Counter(row[1:] for row in rows) <= Counter(flights)

    def test_limit_returns_subset_of_input(self, run, flights):
        rows = run("flight_limit")
        assert len(rows) == 5 and Counter(rows) <= Counter(flights)

    @pytest.mark.parametrize(
        ("name", "places", "descending"),
        [
            ("flights_by_count", (2, 0), False),
            ("daily_country_rollup", (1,), False),
            ("daily_country_cube", (1,), False),
            ("customer_stock_grouping_sets", (1, 2), True),
        ],
    )
    def test_results_are_sorted(self, run, name, places, descending):
        sort_keys = [
            nulls_first(*(row[index] for index in places)) for row in run(name)
        ]
        assert sort_keys == sorted(sort_keys, reverse=descending)


class TestLayout:
    def test_sort_within_partitions_preserves_partitioning(self, spark, data, run):
        rows = run("flight_sort_within_partitions")
        source_df = read_table(spark, data, "flight_counts").select(
            "*", spark_partition_id()
        )
        assert_same_rows([row[:5] for row in rows], source_df)
        for partition in {row[4] for row in rows}:
            ranked = sorted(
                (row[5], nulls_first(row[2])) for row in rows if row[4] == partition
            )
            assert ranked == list(
                enumerate(sorted(count for _, count in ranked), start=1)
            )

    def test_each_destination_maps_to_one_partition(self, run, flights, tmp_path):
        report = run("flight_partition_by_destination", output=str(tmp_path))
        assert_same_rows(
            [row[::3] for row in report], Counter(row[0] for row in flights).items()
        )
        partition_pairs = {row[1:3] for row in report}
        assert len(partition_pairs) == len(
            {source_id for source_id, _ in partition_pairs}
        )
        assert len(report) < 100 or len(partition_pairs) == 5
        files = [
            rows_of(pq.read_table(file))
            for file in tmp_path.glob("records/*/*.parquet")
        ]
        assert sorted(sorted({row[5] for row in file}) for file in files) == [[0], [1]]
        assert_same_rows([row[:4] for file in files for row in file], flights)

    def test_partition_counts_are_configurable(self, spark, medium_data):
        query = QUERIES["flight_partition_by_destination"]
        report = rows_of(query(spark, medium_data, partitions=9, merged_partitions=4))
        assert {row[1] for row in report} == set(range(9))
        assert {row[2] for row in report} == set(range(4))

    def test_rebalanced_files_are_evenly_sized_and_match_report(
        self, run, flights, tmp_path
    ):
        row_counts = dict(run("flight_rebalance_report", output=str(tmp_path)))
        files = sorted(tmp_path.glob("records/*/*.parquet"))
        assert row_counts == {
            n: pq.read_metadata(file).num_rows for n, file in enumerate(files)
        }
        assert sum(row_counts.values()) == len(flights)
        assert all(abs(count - len(flights) / 5) <= 20 for count in row_counts.values())

    def test_line_ids_are_unique(self, run, sql):
        rows = run("line_unique_ids")
        assert len({row[0] for row in rows if row[0] >= 0}) == len(rows)
        assert_same_rows([row[1:] for row in rows], sql("FROM invoice_lines"))


class TestEstimates:
    def test_quantiles_are_within_rank_error_bound(self, run, sql):
        lines = sql(
            "SELECT stock_code, unit_price FROM invoice_lines WHERE isfinite(unit_price)"
        )
        ((count, median),) = run("price_median_approx")
        assert count == len(lines)
        assert_approx_quantile(median, sorted(price for _, price in lines), 0.5)

        prices = defaultdict(list)
        for code, price in lines:
            prices[code].append(price)
        rows = run("product_price_quartiles_approx")
        assert {row[:2] for row in rows} == {
            (code, len(values)) for code, values in prices.items()
        }
        for code, _, *quartiles in rows:
            for quartile, probability in zip(quartiles, (0.25, 0.5, 0.75)):
                assert_approx_quantile(quartile, sorted(prices[code]), probability)

    def test_approx_frequent_values_have_no_false_negatives(self, run, sql):
        candidates = run("frequent_values_approx")
        all_values = {row[:2] for row in run("frequent_values_exact", above=0)}
        frequent = {row[:2] for row in sql(get_reference_sql("frequent_values_exact"))}
        assert frequent and frequent <= set(candidates) <= all_values
        assert len(set(candidates)) == len(candidates)
        assert max(Counter(name for name, _ in candidates).values()) <= 100

    def test_approx_distinct_stock_codes_within_tolerance(self, run, sql):
        ((non_null_count, estimate),) = run("stock_codes_approx")
        (exact,) = sql(
            "SELECT count(stock_code), count(DISTINCT stock_code) FROM invoice_lines"
        )
        assert non_null_count == exact[0] and abs(estimate - exact[1]) <= math.ceil(
            0.15 * exact[1]
        )

    def test_approx_distinct_customers_within_tolerance_at_every_cube_level(
        self, run, sql
    ):
        exact_rows = sql(
            f"""
            SELECT grouping(month, country), month, country, count(*), count(DISTINCT customer_id)
            FROM {DATED_HISTORY} WHERE customer_id IS NOT NULL GROUP BY CUBE (month, country)"""
        )
        rows = run("monthly_customers_approx")
        exact = {row[:4]: row[4] for row in exact_rows}
        assert_same_rows([row[:4] for row in rows], exact)
        assert all(
            abs(row[4] - exact[row[:4]]) <= max(2, 0.1 * exact[row[:4]]) for row in rows
        )


class TestSideOutputs:
    def test_stored_crosstab_has_every_cell(self, spark, run, tmp_path):
        cells = {
            row[:2]: row[2]
            for row in run("stock_quantity_crosstab", output=str(tmp_path))
        }
        crosstab_df = Store(spark, tmp_path).read_latest("crosstab")
        table = crosstab_df.toArrow()
        quantities = {quantity for _, quantity in cells}
        codes = table["stock_code"].to_pylist()
        assert Counter(codes) == Counter({code for code, _ in cells})
        assert table.num_columns == 1 + len(quantities)
        for quantity in quantities:
            value = None if quantity is None else str(quantity)
            name = pivot_column_name(crosstab_df, value, "line_count")
            assert table[name].to_pylist() == [
                cells.get((code, quantity), 0) for code in codes
            ]

    def test_stored_pivot_has_every_day_and_country(self, spark, run, sql, tmp_path):
        run("usa_pivot_column", output=str(tmp_path))
        df = Store(spark, tmp_path).read_latest("daily_pivot")
        cells = sql(f"""
            SELECT day, country, sum(quantity), sum(unit_price) FILTER (isfinite(unit_price))
            FROM {DATED_HISTORY} GROUP BY ALL""")
        rows_by_day = {row["day"]: row for row in df.toArrow().to_pylist()}
        assert set(rows_by_day) == {cell[0] for cell in cells}
        for day, country, *sums in cells:
            names = [
                pivot_column_name(df, country, measure)
                for measure in ("quantity", "price")
            ]
            assert_same_rows([[rows_by_day[day][name] for name in names]], [sums])

    def test_each_invoice_is_one_json_line(self, run, tmp_path):
        documents = run("invoice_documents", output=str(tmp_path))
        contents = [
            file.read_bytes() for file in tmp_path.glob("documents/*/part-*.json")
        ]
        exported = [
            json.loads(line) for content in contents for line in content.splitlines()
        ]
        line_counts = [
            (document["invoice_no"], len(document["lines"])) for document in exported
        ]
        assert_same_rows(line_counts, [document[:2] for document in documents])

    def test_large_invoice_preserves_duplicate_lines(self, spark, tmp_path):
        exprs = (
            "'1' AS invoice_no",
            "string(id % 2) AS stock_code",
            "2.5D AS unit_price",
        )
        lines_df = spark.range(300_000).selectExpr(*exprs)
        lines_df.write.parquet(f"{tmp_path}/invoice_lines.parquet")
        document_df = QUERIES["invoice_documents"](spark, str(tmp_path))
        result_df = document_df.selectExpr("line_count", "slice(lines, 150000, 2)")
        assert rows_of(result_df) == [(300_000, (("0", None, 2.5), ("1", None, 2.5)))]

    def test_rerun_overwrites_clean_history(
        self, spark, data, small_data, run, tmp_path
    ):
        QUERIES["clean_history_table"](spark, small_data, output=str(tmp_path))
        months = {row[-1] for row in run("clean_history_table", output=str(tmp_path))}
        store = Store(spark, tmp_path)
        assert_matches_sql(
            store.read_latest("history"), data, get_reference_sql("clean_history_table")
        )
        partition_dirs = Path(store.commits()[-1].folder("history")).glob("month=*")
        assert None in months and len(list(partition_dirs)) == len(months)
        direct_read_df = spark.read.parquet(f"{tmp_path}/history").drop("commit")
        assert_matches_sql(
            direct_read_df, data, get_reference_sql("clean_history_table")
        )

    def test_message_load_is_idempotent(self, spark, data, run, tmp_path):
        rows = run("json_messages_load", output=str(tmp_path))
        assert_same_rows(run("json_messages_load", output=str(tmp_path)), rows)
        tables = load_messages(spark, table_path(data, "json_messages"), str(tmp_path))
        payloads = dict(rows_of(read_table(spark, data, "json_messages")))
        assert_same_rows(
            tables["records"], [(row[0], *row[2:]) for row in rows if row[1] == "ok"]
        )
        invalid_rows = [
            (row[0], payloads[row[0]], row[1]) for row in rows if row[1] != "ok"
        ]
        assert_same_rows(tables["quarantine"], invalid_rows)


def test_all_lines_share_one_run_timestamp(run, sql):
    start_time = datetime.now(UTC)
    rows = run("run_date_stamps")
    ((run_time, run_day),) = {row[2:4] for row in rows}
    assert (
        start_time <= run_time <= datetime.now(UTC)
        and run_day == run_time.astimezone(UTC).date()
    )
    assert all(row[1] + timedelta(days=row[4]) == run_day for row in rows)
    assert_same_rows(
        [row[:2] for row in rows], sql("SELECT line_id, file_day FROM day_lines")
    )


def test_schema_report_matches_actual_null_counts(spark, data, run):
    table = run_sql(data, "FROM invoice_lines")
    dtypes = read_table(spark, data, "invoice_lines").dtypes
    expected = [
        (name, position, data_type, True, table[name].null_count)
        for position, (name, data_type) in enumerate(dtypes, start=1)
    ]
    assert run("history_schema_report") == expected
