"""Tests for operators that project, filter, clean, nest, append and sort rows."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import (
    AnalysisException,
    NumberFormatException,
    SparkRuntimeException,
)
from pyspark.sql import Row
from pyspark.sql.functions import count_distinct, lit

from tallyframe.functions.sort_keys import ascending, descending
from tallyframe.operators import (
    filters,
    layout,
    nested,
    nulls,
    ordering,
    projection,
    rowsets,
)
from tallyframe.operators.views import query_temp_view
from tallyframe.sources.generated import from_rows, number_range
from tests.awkward_tables import NAN
from tests.support import assert_same_rows, make_df, rows_of


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        ("536365", 2.5, 6),
        ("C536379", NAN, None),
        ("", None, -1),
        (None, None, None),
    ]
    return make_df(spark, rows, "InvoiceNo string, `Unit Price` double, Quantity int")


def collect_invoice_numbers(df) -> list:
    return [row[0] for row in rows_of(df)]


class TestProjection:
    def test_accepts_mixed_names_sql_expressions_and_columns(self, lines):
        exprs = ["unit price", "quantity * 2 AS twice", lit(1).alias("one"), "*"]
        assert rows_of(projection.project(lines, *exprs))[0] == (
            2.5,
            12,
            1,
            "536365",
            2.5,
            6,
        )

    def test_aggregates_can_be_projected(self, lines):
        totals_df = projection.project(
            lines, "avg(Quantity)", "count(DISTINCT InvoiceNo)"
        )
        assert rows_of(totals_df) == [(2.5, 3)]

    @pytest.mark.parametrize("item", ["quantity", "quantity + 1"])
    def test_case_sensitivity_is_scoped_to_one_call(self, lines, item):
        with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
            projection.project(lines, item, exact_case=True)
        assert (
            projection.project(lines, item.capitalize(), exact_case=True).count() == 4
        )
        assert projection.project(lines, item).count() == 4

    def test_column_names_can_be_swapped(self, lines):
        mapping = {"invoiceno": "Quantity", "Quantity": "InvoiceNo"}
        assert projection.rename_columns(lines, mapping).columns[::2] == [
            "Quantity",
            "InvoiceNo",
        ]

    def test_rejects_invalid_column_names(self, lines):
        with pytest.raises(ValueError, match="unknown column"):
            projection.drop_columns(lines, "Quantity", "Country")
        with pytest.raises(ValueError, match="name the columns"):
            projection.drop_columns(lines)
        with pytest.raises(ValueError, match="repeat a name"):
            projection.rename_columns(lines, {"InvoiceNo": "quantity"})

    def test_casts_are_strict_unless_tolerant(self, lines):
        types = {"InvoiceNo": "bigint"}
        assert collect_invoice_numbers(
            projection.cast_columns(lines, types, tolerant=True)
        )[:2] == [536365, None]
        with pytest.raises(NumberFormatException):
            rows_of(projection.cast_columns(lines, types))

    def test_temp_view_query_accepts_parameters(self, lines):
        query = "SELECT `Unit Price` FROM priced WHERE InvoiceNo = :wanted"
        assert rows_of(
            query_temp_view(lines, "priced", query, {"wanted": "536365"})
        ) == [(2.5,)]


class TestFilters:
    def test_filters_string_column_by_numeric_values(self, lines):
        assert collect_invoice_numbers(
            filters.filter_by_values(lines, "InvoiceNo", [536365, 1])
        ) == ["536365"]
        unmatched_df = filters.filter_by_values(
            lines, "InvoiceNo", [536365], others=True
        )
        assert collect_invoice_numbers(unmatched_df) == ["C536379", ""]

    def test_filter_and_its_negation_both_exclude_nulls(self, lines):
        assert collect_invoice_numbers(filters.filter_rows(lines, "Quantity > 0")) == [
            "536365"
        ]
        assert collect_invoice_numbers(
            filters.filter_negated(lines, "Quantity > 0")
        ) == [""]

    def test_date_filter_casts_bound_and_rejects_invalid_date(self, spark):
        df = make_df(spark, [(date(2017, 12, 12),), (date(2017, 12, 20),)], "day date")
        assert rows_of(filters.filter_greater_than(df, "day", "2017-12-12")) == [
            (date(2017, 12, 20),)
        ]
        with pytest.raises(SparkRuntimeException, match="doesn't fit column day"):
            rows_of(filters.filter_greater_than(df, "day", "2017-20-12"))

    @pytest.mark.parametrize(
        "operator",
        [
            lambda df: filters.filter_by_values(df, "Quantity", [2.5]),
            lambda df: filters.filter_greater_than(df, "Quantity", -0.5),
            lambda df: nulls.replace_values(df, {2.7: 99}, ["Quantity"]),
        ],
    )
    def test_rejects_fractional_value_for_integer_column(self, lines, operator):
        with pytest.raises(SparkRuntimeException, match="doesn't fit column Quantity"):
            rows_of(operator(lines))
        assert collect_invoice_numbers(
            filters.filter_by_values(lines, "Quantity", [6.0])
        ) == ["536365"]


class TestNulls:
    def test_drops_rows_with_missing_values(self, lines):
        assert collect_invoice_numbers(nulls.drop_missing(lines)) == ["536365"]
        assert collect_invoice_numbers(nulls.drop_missing(lines, "all")) == [
            "536365",
            "C536379",
            "",
        ]
        numeric_cols = ["Unit Price", "Quantity"]
        assert collect_invoice_numbers(
            nulls.drop_missing(lines, "all", numeric_cols)
        ) == ["536365", ""]

    def test_fill_value_is_cast_to_each_column_type(self, lines):
        filled_df = nulls.fill_missing(lines, 5, lines.columns)
        assert filled_df.dtypes == lines.dtypes
        assert rows_of(filled_df)[1::2] == [("C536379", 5.0, 5), ("5", 5.0, 5)]

    def test_rejects_non_numeric_fill_value_for_numeric_column(self, lines):
        with pytest.raises(SparkRuntimeException, match="doesn't fit column Quantity"):
            rows_of(nulls.fill_each(lines, {"Quantity": "all"}))

    def test_replacements_do_not_chain(self, lines):
        replaced_df = nulls.replace_values(
            lines, {"": "536365", "536365": None}, ["InvoiceNo"]
        )
        assert collect_invoice_numbers(replaced_df) == [None, "C536379", "536365", None]


class TestNested:
    def test_explode_optionally_keeps_empty_and_null_arrays(self, spark):
        df = make_df(
            spark, [(1, ["a", None]), (2, []), (3, None)], "id int, items array<string>"
        )
        expected = [(1, 0, "a"), (1, 1, None)]
        assert (
            rows_of(nested.explode_array(df, "items", "item").drop("items")) == expected
        )
        outer_df = nested.explode_array(df, "items", "item", keep_empty=True).drop(
            "items"
        )
        assert rows_of(outer_df) == [*expected, (2, None, None), (3, None, None)]

    def test_unpacks_selected_struct_fields(self, lines):
        packed_df = nested.pack_struct(lines, "line", ["Quantity", "Unit Price"])
        unpacked_df = nested.unpack_struct(packed_df, "line", ["Unit Price"])
        assert rows_of(unpacked_df)[0] == ("536365", (6, 2.5), 2.5)


class TestAppending:
    def test_appends_rows_matching_schema(self, lines):
        appended_df = rowsets.append_rows(
            lines, [Row("7", 1.0, None), ("7", 1.0, None)]
        )
        assert_same_rows(
            appended_df, [*rows_of(lines), ("7", 1.0, None), ("7", 1.0, None)]
        )

    @pytest.mark.parametrize(
        "row", [("7", 1.0), (7, 1.0, 1), ("7", 1.0, "1"), ("7", 1.0, 2**31)]
    )
    def test_rejects_rows_with_schema_mismatch(self, lines, row):
        with pytest.raises(ValueError, match="doesn't fit the schema"):
            rowsets.append_rows(lines, [row])

    def test_required_fields_are_enforced(self, spark):
        schema = "note string, count bigint NOT NULL"
        assert rows_of(from_rows(spark, [(None, 1)], schema)) == [(None, 1)]
        with pytest.raises(ValueError, match="doesn't fit the schema"):
            from_rows(spark, [("a", None)], schema)

    def test_union_aligns_columns_by_name_and_requires_matching_types(
        self, spark, lines
    ):
        union_df = rowsets.union_by_name(
            [lines.limit(1), number_range(spark, 1, "Extra")]
        )
        assert rows_of(union_df) == [("536365", 2.5, 6, None), (None, None, None, 0)]
        with pytest.raises(ValueError, match="both string and bigint"):
            rowsets.union_by_name([lines, number_range(spark, 1, "invoiceno")])

    @pytest.mark.parametrize(
        "repeat", [rowsets.repeat_rows, rowsets.repeat_rows_in_place]
    )
    def test_large_repeat_counts_are_spread_across_partitions(self, spark, repeat):
        counts = {"none": 0, "one": 1, "a run": 10_000, "many": 200_001}
        df = make_df(
            spark, [*counts.items(), ("unknown", None)], "name string, copies bigint"
        )
        result_df = layout.with_partition_id(repeat(df, "copies"))
        assert Counter(dict(rows_of(result_df.groupBy("name").count()))) == Counter(
            counts
        )
        assert (
            max(size for _, size in rows_of(result_df.groupBy("partition_no").count()))
            < 100_000
        )


class TestOrdering:
    @pytest.mark.parametrize(
        ("key", "expected"),
        [
            (ascending("Quantity"), [None, None, -1, 6]),
            (ascending("Quantity", nulls_first=False), [-1, 6, None, None]),
            (descending("Quantity"), [6, -1, None, None]),
            (descending("Quantity", nulls_first=True), [None, None, 6, -1]),
        ],
    )
    def test_respects_null_ordering(self, lines, key, expected):
        assert [row[2] for row in rows_of(ordering.sort_rows(lines, [key]))] == expected
        assert [
            row[::3] for row in rows_of(ordering.top_rows(lines, 9, [key]))
        ] == list(enumerate(expected, start=1))

    def test_numbering_identical_rows_avoids_partition_skew(self, spark):
        duplicates_df = spark.range(40_000).select(lit("same").alias("value"))
        numbered_df = ordering.number_rows(duplicates_df, [ascending("value")])
        assert sorted(row[0] for row in rows_of(numbered_df)) == list(range(1, 40_001))
        grouped = layout.with_partition_id(numbered_df).groupBy("partition_no")
        assert (
            max(row[1] for row in rows_of(grouped.agg(count_distinct("position"))))
            < 10_000
        )

    def test_duplicate_rows_get_consecutive_row_numbers(self, spark):
        rows = (
            [("b", 2)] * 25_000
            + [("a", 2)] * 3
            + [("c", 7), (None, None), (None, None)]
        )
        df = make_df(spark, rows, "shop string, units int")
        result_df = ordering.number_duplicate_rows(df, [descending("units")])
        expected = sorted(rows, key=lambda row: (-(row[1] or 0), row[0] or ""))
        assert sorted(rows_of(result_df)) == [
            (n, *row) for n, row in enumerate(expected, start=1)
        ]

    def test_paginates_each_group_in_sort_order(self, spark):
        df = make_df(
            spark, [("a", 3), ("a", 1), ("a", 2), (None, 5)], "shop string, units int"
        )
        paged_df = ordering.number_pages(df, ["shop"], [ascending("units")], 2)
        assert_same_rows(
            paged_df, [(1, "a", 1), (1, "a", 2), (2, "a", 3), (1, None, 5)]
        )


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), layout.cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory
