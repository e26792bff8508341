"""Tests for aggregation, pivot and join operators."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    grouping_id,
    spark_partition_id,
)

from tallyframe.operators import aggregates, frequencies, joins, pivots, subtotals
from tallyframe.operators.quantiles import exact_quantiles
from tallyframe.operators.statistics import find_outliers
from tallyframe.session import scoped_settings
from tallyframe.sources.store import Store
from tests.support import assert_same_rows, make_df, physical_plan, rows_of


@pytest.fixture(scope="module")
def sales(spark):
    rng = random.Random(2)
    choices = (
        ["a", "b", None],
        [1, 2, None],
        ["x", "X", "x ", "x_", "null", None],
        [1, -5, None],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(80)]
    return make_df(spark, rows, "shop string, day int, item string, units int")


class TestAggregates:
    def test_string_and_dict_specs_are_equivalent(self, sales):
        from_dict_df = aggregates.aggregate(
            sales, ["shop"], {"UNITS": ["avg", "count"], "day": "max"}
        )
        from_strings_df = aggregates.aggregate(
            sales, ["shop"], ["mean(units)", "count(units)", "max(day)"]
        )
        assert from_dict_df.columns == ["shop", "units_avg", "units_count", "day_max"]
        assert_same_rows(from_dict_df, from_strings_df)

    def test_first_and_last_preserve_nulls(self, spark):
        df = make_df(spark, [(5, "b"), (1, None), (9, "a")], "line int, code string")
        assert rows_of(aggregates.first_and_last(df, "code", by="line")) == [
            (1, None, 9, "a")
        ]

    def test_collects_value_counts_per_group(self, spark):
        df = make_df(
            spark, [(1, "b"), (1, "a"), (1, "b"), (1, None)], "shop int, item string"
        )
        counts_df = aggregates.collect_value_counts(df, "item", ["shop"])
        assert rows_of(counts_df) == [(1, ("a", "b"), (1, 2))]

    def test_frequency_threshold_is_exclusive(self, spark):
        df = make_df(
            spark, [("a",)] * 29 + [("b",)] * 30 + [(None,)] * 41, "item string"
        )
        frequent_df = frequencies.frequent_values(df, ["item"], above=0.29)
        assert rows_of(frequent_df) == [("item", "b", 30, 0.3)]

    def test_z_score_of_exactly_three_is_not_an_outlier(self, spark):
        at_threshold = [("a", 7 * units) for units in [3] + [-1] * 3 + [0] * 9]
        above_threshold = [("b", units) for units in [9] + [0] * 10]
        df = make_df(spark, at_threshold + above_threshold, "item string, units int")
        assert [row[:2] for row in rows_of(find_outliers(df, "units", ["item"]))] == [
            ("b", 9)
        ]

    def test_exact_quantiles_on_high_cardinality_column(self, spark):
        df = spark.range(1, 30_001).select((col("id") / 8).alias("price"))
        probabilities = {"least": 0, "low": 0.07, "middle": 0.5, "greatest": 1}
        expected = (True, 30_000, 1 / 8, 2_100 / 8, 15_000 / 8, 30_000 / 8)
        assert rows_of(exact_quantiles(df, "price", probabilities)) == [expected]


class TestSubtotals:
    DIMENSIONS = ("shop", "day", "item")

    @staticmethod
    def measures():
        return {"units": subtotals.total("units"), "lines": subtotals.line_count()}

    @pytest.mark.parametrize("kind", ["rollup", "cube"])
    def test_matches_native_spark_rollup_and_cube(self, sales, kind):
        expected_df = getattr(sales, kind)(*self.DIMENSIONS).agg(
            grouping_id().alias("level"),
            F.sum("units").alias("sum"),
            F.count("*").alias("count"),
        )
        actual_df = getattr(subtotals, kind)(sales, self.DIMENSIONS, self.measures())
        assert_same_rows(
            actual_df, expected_df.select("level", *self.DIMENSIONS, "sum", "count")
        )

    @pytest.mark.parametrize(
        "levels", [[0], [7], *combinations([0, 3, 6, 7], 2)], ids=str
    )
    def test_selected_levels_match_filtered_full_cube(self, sales, levels):
        full_cube_df = subtotals.cube(sales, self.DIMENSIONS, self.measures())
        partial_cube_df = subtotals.cube(
            sales, self.DIMENSIONS, self.measures(), levels
        )
        assert_same_rows(
            partial_cube_df, full_cube_df.filter(col("level").isin(*levels))
        )

    def test_rejects_invalid_groupings(self, sales):
        with pytest.raises(ValueError, match="levels are"):
            subtotals.rollup(sales, self.DIMENSIONS, self.measures(), [2])
        with pytest.raises(ValueError, match="groupings"):
            subtotals.grouping_sets(sales, ["shop"], [["day"]], self.measures())


class TestPivots:
    def test_dynamic_pivot_columns_resolve_by_exact_value_after_publish(
        self, spark, sales, tmp_path
    ):
        aggregated_df = sales.groupBy("shop", "item").agg(
            F.sum("units").alias("units"), F.count("day")
        )
        tables = {"wide": pivots.pivot_dynamic(aggregated_df, ["shop"], "item")}
        pivoted_df = Store(spark, tmp_path).publish(tables)["wide"]
        actual = {}
        for item in ["x", "X", "x ", "x_", "null", None, "absent"]:
            if name := pivots.pivot_column_name(pivoted_df, item, "units"):
                actual |= {(row.shop, item): row[name] for row in pivoted_df.collect()}
        assert actual == dict.fromkeys(actual) | {
            row[:2]: row[2] for row in rows_of(aggregated_df)
        }

    def test_dynamic_pivot_handles_thousands_of_values(self, spark):
        df = spark.range(2_500).selectExpr(
            "id % 2 AS shop", "id AS size", "id + 1 AS units"
        )
        pivoted_df = pivots.pivot_dynamic(df, ["shop"], "size", empty=0)
        expected = [
            (shop, *((n + 1) * (n % 2 == shop) for n in range(2_500)))
            for shop in (0, 1)
        ]
        assert_same_rows(pivoted_df, expected)

    def test_static_pivot_values_may_include_null(self, sales):
        labels = {1: "one", None: "none"}
        measures = {"top": "units"}
        pivoted_df = pivots.pivot_static(
            sales, ["shop"], "day", labels, measures, function=F.max
        )
        assert pivoted_df.columns == ["shop", "one_top", "none_top"]
        assert_same_rows(
            pivoted_df, sales.groupBy("shop").pivot("day", [1, None]).max("units")
        )


class TestLookupJoin:
    @pytest.fixture
    def rows(self, spark):
        key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END").cast("int")
        return spark.range(30_000, numPartitions=8).select("id", key.alias("key"))

    @pytest.fixture
    def lookup(self, spark):
        return spark.range(400).selectExpr("id AS key", "array(string(id)) AS note")

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    @pytest.mark.parametrize(
        "limit", [0, joins.BROADCAST_BYTES], ids=["salted", "broadcast"]
    )
    def test_salted_and_broadcast_joins_match_native_join(
        self, monkeypatch, rows, lookup, how, limit
    ):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
        joined_df = joins.lookup_join(rows, lookup, ["key"], how)
        assert ("SortMergeJoin" in physical_plan(joined_df)) == (limit == 0)
        assert_same_rows(joined_df, rows.join(lookup, "key", how))

    def test_salting_spreads_skewed_keys_across_partitions(self, spark, rows, lookup):
        with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            joined_df = joins.SaltedRows(rows, ["key"]).join(lookup, "left")
            with_partition_id_df = joined_df.withColumn("task", spark_partition_id())
            partition_counts_df = with_partition_id_df.groupBy("key").agg(
                count_distinct("task"), F.count("note")
            )
            salted_keys = {
                key for key, count, _ in rows_of(partition_counts_df) if count > 2
            }
        assert salted_keys == {7, None}

    def test_fits_broadcast_measures_actual_value_sizes(self, spark, monkeypatch):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
        assert joins.fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 10) AS text")
        )
        assert not joins.fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 1000) AS text")
        )
