"""Regression tests for scalable physical plans: filter pushdown, few shuffles, no cross joins."""

import re

import pytest

from tallyframe.plans.catalog import QUERIES
from tests.support import physical_plan

NO_SHUFFLE_QUERIES = """
    black_or_white_lines color_flags color_mask_and_extract complete_lines day_files_validation
    day_first_dates description_case_forms description_map_lookup description_pattern_groups
    description_word_rows fill_missing_values flight_projection flight_sample
    flight_sort_within_partitions formula_columns invoice_key_sample json_path_values
    json_to_records latest_lines_preview line_unique_ids lines_to_json period_date_arithmetic
    retail_union_by_name top_flight_counts
""".split()

SINGLE_SHUFFLE_QUERIES = """
    day_files_infer_schema distinct_routes flight_files_infer_schema frequent_values_approx
    invoice_customer_counts invoice_quantity_stats invoice_time_parse quantity_moments
    route_year_pivot
""".split()

SINGLE_DATE_PARSE_QUERIES = """
    country_weekly_trend customer_cohorts customer_profiles daily_country_pivot
    daily_country_rollup monthly_color_sales monthly_customers_approx
""".split()

PUSHED_FILTERS = {
    "rare_routes": "LessThan(flight_count,2)",
    "invoice_lookup": "EqualTo(invoice_no,536365)",
    "other_invoice_lines": "Not(EqualTo(invoice_no,536365))",
    "expensive_postage_lines": "EqualTo(stock_code,DOT)",
    "high_price_lines": "GreaterThan(unit_price,250.0)",
    "black_or_white_lines": "StringContains(description,BLACK)",
    "color_flags": "StringContains(description,RED)",
    "complete_lines": "IsNotNull(customer_id)",
    "drop_unidentified_lines": "Or(IsNotNull(stock_code),IsNotNull(invoice_no))",
    "day_files_validation": "StringEndsWith(file_name,.csv)",
    "customer_day_ranking": "IsNotNull(customer_id)",
}

COLUMNS_READ = {
    "customer_day_ranking": {"customer_id", "invoice_date", "quantity"},
    "daily_country_cube": {"invoice_date", "country", "quantity"},
    "day_first_dates": {"entry_id", "due_text"},
    "invoice_quantity_covariance": {"invoice_no", "quantity"},
    "word_frequencies": {"description", "stock_code"},
}


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name, scale="sf0.01": physical_plan(
        QUERIES[name](spark, str(data_root / scale))
    )


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("name", [*NO_SHUFFLE_QUERIES, *SINGLE_SHUFFLE_QUERIES])
def test_plan_has_expected_shuffles_and_no_python_udfs_or_joins(plan_of, name, scale):
    operators = get_plan_operators(plan_of(name, scale))
    assert operators.count("Exchange") == (name in SINGLE_SHUFFLE_QUERIES)
    assert not [
        operator for operator in operators if "Python" in operator or "Join" in operator
    ]


@pytest.mark.parametrize("name", PUSHED_FILTERS)
def test_filters_are_pushed_down_to_scan(plan_of, name):
    assert PUSHED_FILTERS[name] in re.search("PushedFilters: (.*)", plan_of(name))[1]


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_scans_prune_unused_columns(plan_of, name):
    schemas = re.findall("ReadSchema: struct<(.*)>", plan_of(name))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == COLUMNS_READ[name]


@pytest.mark.parametrize("name", SINGLE_DATE_PARSE_QUERIES)
def test_dates_are_parsed_after_grouping_by_raw_string(plan_of, name):
    nodes = re.split(r"^\(\d+\) ", plan_of(name), flags=re.MULTILINE)
    first_shuffle = min(
        n for n, node in enumerate(nodes) if node.startswith("Exchange")
    )
    assert (
        min(n for n, node in enumerate(nodes) if "regexp_replace" in node)
        > first_shuffle
    )


@pytest.mark.parametrize("name", ["customer_order_null_placement", "quantity_outliers"])
def test_small_lookups_use_broadcast_join_without_shuffle(plan_of, name):
    operators = get_plan_operators(plan_of(name))
    assert "Exchange" not in operators and "Window" not in operators
    assert [operator for operator in operators if "Join" in operator] == [
        "BroadcastHashJoin"
    ]


@pytest.mark.parametrize("name", ["flight_total_order", "customer_running_max"])
def test_windows_over_large_groups_are_partitioned_by_slice(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"windowspecdefinition\(.*_slice#\d+, _task#", plan)
    assert [op for op in get_plan_operators(plan) if "Join" in op] == [
        "BroadcastHashJoin"
    ]


@pytest.mark.parametrize(
    "name",
    ["daily_country_cube", "customer_stock_grouping_sets", "flight_sql_over_view"],
)
def test_all_grouping_levels_share_one_scan(spark, medium_data, name):
    result_df = QUERIES[name](spark, medium_data)
    result_df.collect()
    final_plan = physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_daily_ranking_is_lazy_with_one_scan_and_two_shuffles(spark, medium_data):
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    result_df = QUERIES["customer_day_ranking"](spark, medium_data)
    assert set(tracker.getJobIdsForGroup()) <= jobs_before
    result_df.collect()
    final_plan = physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1
    assert len(re.findall(r"- Exchange ", final_plan)) == 2
