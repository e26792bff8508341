"""Deduplication is exact, and partition sizes stay bounded as the table grows."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyframe.operators import copies
from tallyframe.reports.sales import clean_history, build_invoice_documents
from tallyframe.workspace import checkpoint
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    rows_of,
    shuffled_bytes,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 1_000)


def make_history_df(spark, num_rows: int):
    # Synthetic invoice lines; each appears twice.
    ids = spark.range(num_rows).selectExpr(f"id % {num_rows // 2} AS id")
    lines = ids.selectExpr(
        "string(id DIV 2) AS invoice_no",
        "string(id % 7) AS stock_code",
        "' MUG ' AS description",
        "1 AS quantity",
        "'1/2/2011 8:30' AS invoice_date",
        "2.5D AS unit_price",
    )
    return checkpoint(lines)


def get_weight_per_partition(df, weight) -> list[int]:
    partition_weights = Counter()
    for partition_id, row_weight in rows_of(df.select(spark_partition_id(), weight)):
        partition_weights[partition_id] += row_weight
    return list(partition_weights.values())


@pytest.mark.parametrize("together", [[], ["a.b"], ["price"]])
def test_counts_rare_and_frequent_duplicates_exactly(spark, together):
    nan = float("nan")
    expected = [
        (None, None, 2_000),
        ("a", 0.0, 1_500),
        ("a", nan, 3),
        ("b", 0.0, 2),
        ("", None, 1),
    ]
    rows = [
        (text, -0.0 if price == 0 and i % 2 else price)
        for text, price, count in expected
        for i in range(count)
    ]
    df = make_df(spark, rows, "`a.b` string, price double")
    assert_same_rows(copies.count_duplicates(df, "copies", together), expected)
    assert rows_of(copies.count_duplicates(df.limit(0), "copies", together)) == []


def test_frequent_duplicates_are_aggregated_before_shuffle(spark):
    df = spark.range(40_000).selectExpr("if(id < 10, id, -1) AS value")
    duplicate_counts = copies.count_duplicates(df, "copies")
    assert 0 < shuffled_bytes(spark, duplicate_counts.collect) < 2_000


@pytest.mark.parametrize("rows", [8_000, 32_000])
def test_invoice_nesting_bounds_partition_size_with_one_shuffle(spark, rows):
    nested = build_invoice_documents(make_history_df(spark, rows))
    partition_weights = get_weight_per_partition(nested, "line_count")
    assert sum(partition_weights) == rows and max(partition_weights) < 1_500
    assert physical_plan(nested).count(") Exchange") == 1


@pytest.mark.parametrize("rows", [8_000, 32_000])
def test_history_cleaning_bounds_partition_size_with_one_shuffle(spark, rows):
    cleaned = clean_history(make_history_df(spark, rows))
    partition_weights = get_weight_per_partition(cleaned, lit(2))
    assert sum(partition_weights) == rows and max(partition_weights) < 1_500
    assert physical_plan(cleaned).count(") Exchange") == 1
