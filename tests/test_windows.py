"""Tests that sliced windows match native Spark windows while splitting up large groups."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, lit, rank

from tallyframe.functions.sort_keys import ascending, descending, to_sort_columns
from tallyframe.operators import windows
from tallyframe.operators.slices import (
    IS_SLICED,
    IS_TIED,
    SLICE,
    find_slice_boundaries,
    with_slices,
)
from tallyframe.session import scoped_settings
from tallyframe.workspace import checkpoint
from tests.support import assert_same_rows, make_df, physical_plan, rows_of

NUM_ROWS = 9_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data with two large groups (one null-keyed) and many ties, nulls, NaNs and signed zeros."""
    rng = random.Random(5)
    edge_case_prices = [None, float("nan"), 0.0, -0.0, float("inf"), 2.5, 2.5, 2.5]
    rows = [
        (
            line,
            rng.choice(["large", "large", None, f"small {rng.randrange(300)}"]),
            rng.choice(edge_case_prices) if rng.random() < 0.6 else rng.uniform(-9, 9),
            rng.choice(
                [None, "", "é", "🎁", "\uffff", 'a"\\\n', str(rng.randrange(99))]
            ),
            datetime(2011, 3, 27, 2) + timedelta(microseconds=rng.randrange(3000)),
            rng.choice([None, rng.randrange(-line - 1, line + 1)]),
        )
        for line in range(NUM_ROWS)
    ]
    schema = "line bigint, shop string, price double, note string, time timestamp_ntz, units int"
    return make_df(spark, rows, schema).repartition(6, "line").transform(checkpoint)


@pytest.mark.parametrize("keys", [[], ["shop"]], ids=["whole table", "per shop"])
@pytest.mark.parametrize(
    "order",
    [
        [ascending("price")],
        [descending("price"), ascending("note", nulls_first=False)],
        [descending("note", nulls_first=True)],
        [ascending("time"), descending("line")],
    ],
    ids=lambda order: "-".join(key.name for key in order),
)
def test_metrics_match_native_window(skewed, keys, order):
    assert len(find_slice_boundaries(skewed, keys, order).places) > 3
    window = Window.partitionBy(*keys).orderBy(*to_sort_columns(order))
    metric_pairs = {
        "rank": (windows.rank(), rank().over(window)),
        "dense_rank": (windows.dense_rank(), dense_rank().over(window)),
        "count": (windows.running_count(), count(lit(1)).over(window)),
        "sum": (windows.running_sum("units"), F.sum("units").over(window)),
        "max": (windows.running_max("units"), F.max("units").over(window)),
        "min": (windows.running_min("units"), F.min("units").over(window)),
        "total": (
            windows.group_sum("units"),
            F.sum("units").over(Window.partitionBy(*keys)),
        ),
    }
    sliced_df = windows.with_window_metrics(
        skewed, keys, order, {name: pair[0] for name, pair in metric_pairs.items()}
    )
    assert_same_rows(
        sliced_df,
        skewed.withColumns({name: pair[1] for name, pair in metric_pairs.items()}),
    )


def test_row_numbers_have_no_gaps_among_ties(skewed):
    numbered_df = windows.with_window_metrics(
        skewed, [], [ascending("shop")], {"n": windows.row_number()}
    )
    rows = sorted(rows_of(numbered_df.select("n", "shop")))
    assert [row_number for row_number, _ in rows] == list(range(1, NUM_ROWS + 1))
    shops = [shop or "" for _, shop in rows]
    assert shops == sorted(shops)


def test_only_large_groups_are_sliced_and_slice_size_is_bounded(skewed):
    order = [ascending("price")]
    sliced_df = with_slices(
        skewed, ["shop"], order, find_slice_boundaries(skewed, ["shop"], order)
    )
    assert_same_rows(
        sliced_df.filter(IS_SLICED).select("shop").distinct(), [("large",), (None,)]
    )
    slice_sizes_df = sliced_df.filter(~col(IS_TIED)).groupBy("shop", SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 10


def test_query_plan_scales_to_many_slice_boundaries(spark):
    num_rows = 5_200_000
    df = spark.range(num_rows)
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "256"}):
        assert len(find_slice_boundaries(df, [], [descending("id")]).places) > 900
        ranked_df = windows.with_window_metrics(
            df, [], [descending("id")], {"rank": windows.rank()}
        )
        assert ranked_df.filter(col("rank") == num_rows - col("id")).count() == num_rows


@pytest.mark.parametrize(
    "value",
    [
        "timestampadd(YEAR, int(id * 7 - 20000), TIMESTAMP_NTZ '2000-01-01 00:00:00.000001')",
        "timestamp_micros((id - 3000) * 99999999999999)",
        "date_from_unix_date(int(id - 3000) * 2000)",
        "cast(id AS decimal(38, 20)) / 7",
        "unhex(hex(hash(id)))",
        "string(unhex(hex(hash(id))))",
    ],
    ids=["far times", "far instants", "far dates", "decimals", "bytes", "invalid text"],
)
def test_slicing_supports_edge_case_partition_and_sort_keys(spark, value):
    group_expr = value.replace("id", "(id % 5 * 1400)")
    df = spark.range(6000).selectExpr(
        "id", f"{group_expr} AS shop", f"{value} AS value"
    )
    order = [ascending("value")]
    assert find_slice_boundaries(df, ["shop"], order).places
    ranked_df = windows.with_window_metrics(
        df, ["shop"], order, {"rank": windows.rank()}
    )
    native_rank = rank().over(Window.partitionBy("shop").orderBy("value"))
    assert_same_rows(ranked_df.select("id", "rank"), df.select("id", native_rank))


def test_small_groups_use_native_window_without_join(spark):
    df = spark.range(20_000).select("id", (col("id") % 5000).alias("shop"))
    ranked_df = windows.with_window_metrics(
        df, ["shop"], [ascending("id")], {"rank": windows.rank()}
    )
    assert "Join" not in physical_plan(ranked_df)


def test_supports_special_characters_in_column_names(skewed):
    renamed_df = skewed.select(col("shop").alias("a.b"), col("line").alias("c `d`"))
    ranked_df = windows.with_window_metrics(
        renamed_df, ["a.b"], [ascending("c `d`")], {"e.f": windows.rank()}
    )
    native_rank = rank().over(Window.partitionBy("shop").orderBy("line"))
    assert_same_rows(ranked_df, skewed.select("shop", "line", native_rank))


def test_rejects_invalid_arguments(skewed):
    with pytest.raises(ValueError, match="needs an order"):
        windows.with_window_metrics(skewed, ["shop"], [], {"rank": windows.rank()})
    with pytest.raises(ValueError, match="already has"):
        windows.with_window_metrics(
            skewed, [], [ascending("line")], {"units": windows.rank()}
        )


def test_top_ranked_keeps_ties_and_limits_before_the_shuffle(spark):
    rows = [("a", 3), ("a", 2), ("a", 2), ("a", 1), (None, 1)]
    totals_df = make_df(spark, rows, "shop string, units int")
    top_ranked_df = windows.top_ranked(totals_df, ["shop"], [descending("units")], 2)
    assert "2, Partial" in physical_plan(top_ranked_df)
    assert_same_rows(
        top_ranked_df, [("a", 3, 1), ("a", 2, 2), ("a", 2, 2), (None, 1, 1)]
    )
