"""Results are unaffected by large lookup tables, executor loss and different session settings."""

import pytest

from tallyframe.operators import joins, windows
from tallyframe.plans.catalog import QUERIES, get_reference_sql
from tallyframe.session import scoped_settings
from tests.support import assert_matches_sql, assert_same_rows, rows_of

SIZE_DEPENDENT_QUERIES = """
    customer_day_ranking customer_order_null_placement price_quantiles_exact
    product_association_rules quantity_outliers
""".split()

MATERIALIZING_QUERIES = """
    customer_day_ranking customer_order_null_placement customer_running_max customer_segments
    flight_hops flight_random_split flight_total_order frequent_product_sets
    product_recommendations quantity_prediction
""".split()

PARSE_OR_CAST_QUERIES = """
    day_files_validation description_word_arrays flight_files_infer_schema formula_columns
    invoice_time_parse json_path_values period_date_arithmetic tolerant_casts
""".split()


@pytest.fixture
def everything_is_large(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(windows, "UNCUT_GROUP_ROWS", 0)


def simulate_executor_loss(spark) -> None:
    """Discard all cached partitions and shuffle output held by executors."""
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_strategies_match_sql(
    spark, awkward_data, everything_is_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), awkward_data, get_reference_sql(name)
    )


def test_sliced_ranking_matches_sql(spark, awkward_data):
    result = QUERIES["customer_day_ranking"](spark, awkward_data, slice_days=True)
    assert_matches_sql(result, awkward_data, get_reference_sql("customer_day_ranking"))


def test_predictions_do_not_depend_on_broadcasts(spark, awkward_data, request):
    baseline = rows_of(QUERIES["quantity_prediction"](spark, awkward_data))
    request.getfixturevalue("everything_is_large")
    assert_same_rows(QUERIES["quantity_prediction"](spark, awkward_data), baseline)


@pytest.mark.parametrize("name", MATERIALIZING_QUERIES)
def test_result_is_unchanged_after_executor_loss(spark, small_data, name):
    result = QUERIES[name](spark, small_data)
    baseline = rows_of(result)
    simulate_executor_loss(spark)
    assert baseline
    assert_same_rows(result, baseline)


@pytest.mark.parametrize("name", PARSE_OR_CAST_QUERIES)
def test_legacy_session_settings_do_not_change_results(spark, awkward_data, name):
    settings = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.caseSensitive": "true",
        "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
    }
    with scoped_settings(spark, settings):
        assert_matches_sql(
            QUERIES[name](spark, awkward_data), awkward_data, get_reference_sql(name)
        )
