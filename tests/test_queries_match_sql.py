"""Test that every query with reference SQL returns the same rows as DuckDB."""

import json
from pathlib import Path

import pytest

from tallyframe.plans.catalog import QUERIES, get_reference_sql
from tallyframe.session import scoped_settings
from tests.support import assert_has_schema, assert_matches_sql, rows_of

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]
# Expected result schemas. Callers depend on the column names, order and types.
SCHEMAS = json.loads(Path(__file__).with_name("result_schemas.json").read_text())


def run_query(spark, data_dir: str, name: str):
    result_df = QUERIES[name](spark, data_dir)
    if name in SCHEMAS:
        assert_has_schema(result_df, SCHEMAS[name])
    return result_df


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, medium_data, name):
    assert_matches_sql(
        run_query(spark, medium_data, name), medium_data, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_in_dst_time_zone(spark, awkward_data, name):
    with scoped_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_sql(
            run_query(spark, awkward_data, name), awkward_data, get_reference_sql(name)
        )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(
        run_query(spark, empty_data, name), empty_data, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_queries_without_sql_run_on_empty_tables(spark, empty_data, name):
    expected_row_counts = {
        "flight_rebalance_report": 5,
        "history_schema_report": 8,
        "monthly_customers_approx": 1,
        "price_median_approx": 1,
        "stock_codes_approx": 1,
    }
    assert len(rows_of(run_query(spark, empty_data, name))) == expected_row_counts.get(
        name, 0
    )
