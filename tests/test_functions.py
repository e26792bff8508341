"""Tests for column functions on hand-picked values. Malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import array, lit, struct, transform
from pyspark.sql.types import StructType

from tallyframe.functions import csv_text, json_text, numbers, statistics, text, times
from tallyframe.functions.columns import column, quote_name
from tallyframe.functions.user import register_function, scalar_function
from tallyframe.session import scoped_settings
from tests.awkward_tables import BROKEN_JSON, INFINITY, NAN
from tests.support import evaluate, make_df, rows_of


def assert_evaluates_to(
    spark, expression, expected: dict, input_type: str = "string"
) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, input_type)))
        == expected
    )


def test_column_names_with_special_characters_resolve(spark):
    name = "This Long `Column`-Name.1"
    df = spark.range(1).toDF(name)
    assert df.select(column(name)).columns == [name]
    assert df.selectExpr(quote_name(name)).columns == [name]


class TestTimes:
    def test_parse_time_requires_full_format_match(self, spark):
        expected = {
            "6/12/2011 13:17": datetime(2011, 6, 12, 13, 17),
            "06/02/2011 03:07": datetime(2011, 6, 2, 3, 7),
            "2/30/2011 1:00": None,
            "6/12/2011 13:17\n": None,
            "2011-06-12 13:17:00": None,
            "": None,
            None: None,
        }
        assert_evaluates_to(
            spark, times.parse_time("value", times.MONTH_FIRST_TIME), expected
        )

    def test_formats_are_tried_in_order(self, spark):
        parsed = times.parse_date(
            "value", times.DAY_FIRST_DATE, times.ISO_DATE, "dd.MM.yyyy"
        )
        expected = {
            "2017-12-11": date(2017, 11, 12),
            "2017-12-20": date(2017, 12, 20),
            "05.01.2016": date(2016, 1, 5),
            "05x01x2016": None,
        }
        assert_evaluates_to(spark, parsed, expected)

    def test_strict_parsing_raises_on_invalid_date_but_allows_null(self, spark):
        parsed = times.parse_date("value", times.ISO_DATE, strict=True)
        assert_evaluates_to(spark, parsed, {"2017-01-01": date(2017, 1, 1), None: None})
        with pytest.raises(SparkRuntimeException, match="2016-20-12"):
            evaluate(spark, parsed, ["2016-20-12"])

    @pytest.mark.parametrize(
        ("layout", "good", "time", "bad"),
        [
            ("yyyyMMdd", "20160229", (2016, 2, 29), ["20170229", "2016229"]),
            (
                "yyyy-MM-dd'T'HH:mm:ss",
                "2017-03-12T02:30:09",
                (2017, 3, 12, 2, 30, 9),
                ["2017"],
            ),
            (
                "yyyy-MM-dd HH:mm:ss.SSS",
                "2017-03-12 02:30:00.250",
                (2017, 3, 12, 2, 30, 0, 250_000),
                ["2017-03-12 02:30:00.25", "2017-02-30 02:30:00.250"],
            ),
            (
                "dd MMM yyyy",
                "10 Oct 1582",
                (1582, 10, 10),
                ["5 Jan 2017", "05 13 2017"],
            ),
            ("M/d/yy", "1/05/99", (2099, 1, 5), ["1/5/1999", "2/30/17"]),
            (
                "MMMM d, yyyy[ h:mm a]",
                "May 3, 2018 1:05 PM",
                (2018, 5, 3, 13, 5),
                ["Mai 3, 2018"],
            ),
            ("yyyy-MM", "2018-05", (2018, 5, 1), ["0000-05", "2018-13"]),
        ],
    )
    def test_supports_spark_datetime_patterns(self, spark, layout, good, time, bad):
        expected = {good: datetime(*time)} | dict.fromkeys(
            [*bad, f" {good}", f"{good}x", "", None]
        )
        settings = {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
        }
        with scoped_settings(spark, settings):
            assert_evaluates_to(spark, times.parse_time("value", layout), expected)

    @pytest.mark.parametrize("layout", ["", "YYYY-ww", "yyyy-jj", "yyyy-MM-dd'T"])
    def test_rejects_invalid_formats(self, spark, layout):
        with pytest.raises(ValueError, match="layout"):
            times.parse_time("value", layout)

    def test_months_apart(self, spark):
        month_diff = times.months_apart(lit(date(2016, 1, 1)), "value")
        assert_evaluates_to(
            spark,
            month_diff,
            {date(2017, 5, 22): -16.67741935, date(2015, 1, 1): 12},
            "date",
        )

    def test_utc_date_ignores_session_time_zone(self, spark):
        expected = {
            datetime(2020, 1, 1, 23, 30, tzinfo=UTC): date(2020, 1, 1),
            datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC): date(1969, 12, 31),
        }
        with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
            assert_evaluates_to(
                spark, times.to_utc_date("value"), expected, "timestamp"
            )


class TestNumbers:
    def test_parses_integers(self, spark):
        expected = {
            "-007": -7,
            "+1": 1,
            " 1": None,
            "1.0": None,
            "1\x00": None,
            "9" * 19: None,
        }
        assert_evaluates_to(spark, numbers.parse_integer("value"), expected)
        lenient = numbers.parse_integer(
            "value", allow_padding=True, allow_point_zero=True
        )
        assert_evaluates_to(
            spark, lenient, {" 1.0\t": 1, " 1": None, "1.5": None, "1 2": None}
        )

    def test_parses_decimal_numbers(self, spark):
        expected = {
            "2.5": 2.5,
            "-.5e1": -5,
            "7.": 7,
            "NaN": None,
            "1f": None,
            "0x1p3": None,
        }
        assert_evaluates_to(spark, numbers.parse_number("value"), expected)

    def test_half_up_and_half_even_rounding(self, spark):
        rounded = array(
            numbers.round_half_up("value"), numbers.round_half_even("value")
        )
        assert_evaluates_to(
            spark, rounded, {2.5: (3, 2), 3.5: (4, 4), -2.5: (-3, -2)}, "double"
        )

    def test_to_cents_rounds_shortest_decimal_representation(self, spark):
        expected = {
            1.005: Decimal("1.01"),
            -2.675: Decimal("-2.68"),
            NAN: None,
            INFINITY: None,
        }
        assert_evaluates_to(spark, numbers.to_cents("value"), expected, "double")

    def test_constant_column_has_zero_stddev_and_null_standardized_moments(self, spark):
        df = spark.range(1000, numPartitions=7).withColumn("value", lit(0.1))
        stats_df = df.agg(
            statistics.sample_deviation("value"),
            statistics.population_skewness("value"),
            statistics.excess_kurtosis("value"),
            statistics.correlation("value", "id"),
        )
        assert rows_of(stats_df) == [(0.0, None, None, None)]


class TestText:
    def test_case_variants_use_full_unicode_mappings(self, spark):
        def expected_variants(value: str) -> tuple:
            title = " ".join(word.capitalize() for word in value.split(" "))
            return value.lower(), value.lower().upper(), title

        values = [
            "TWO-TONE JUG",
            "ßa  Straße\tx",
            "İADE",
            "ΟΔΟΣ ǆa ﬁn",
            "miller's 🎁X ",
            "",
        ]
        assert_evaluates_to(
            spark,
            array(*text.case_variants("value")),
            {v: expected_variants(v) for v in values},
        )

    def test_pad_or_truncate_counts_code_points(self, spark):
        fixed_width = text.pad_or_truncate("value", 3, align="right", filler=".")
        assert_evaluates_to(
            spark, fixed_width, {"HELLO": "HEL", "🎁": "..🎁", "": "...", None: None}
        )

    def test_keywords_and_masks_are_treated_as_literals(self, spark):
        masked = text.mask_keywords("value", ["A.B", "(C)"], "$1\\")
        assert_evaluates_to(spark, masked, {"A.B AxB (C)": "$1\\ AxB $1\\"})

    def test_regex_functions_support_capture_groups(self, spark):
        pattern = r"(\p{L})?(\d+)"
        results = struct(
            text.extract_first_match("value", pattern, 1),
            text.extract_all_matches("value", pattern, 2),
            text.replace_matches("value", pattern, "$2$1"),
        )
        expected = {
            "1 é22": ("", ("1", "22"), "1 22é"),
            "-": ("", (), "-"),
            None: (None,) * 3,
        }
        assert_evaluates_to(spark, results, expected)

    def test_keyword_flags_accept_custom_keywords(self, spark):
        df = make_df(spark, [("TEAL plum",)], "value string")
        flags_df = df.select(*text.keyword_flags("value", ["teal", "plum"]))
        assert flags_df.first().asDict() == {"is_teal": True, "is_plum": False}

    @pytest.mark.parametrize("mapping", [("ABC", "12"), ("AA", "12")])
    def test_rejects_lossy_character_mappings(self, spark, mapping):
        with pytest.raises(ValueError, match="replacement"):
            text.translate_characters("value", *mapping)


class TestCsv:
    @staticmethod
    def values():
        return transform(
            csv_text.split_csv("value"), lambda field: csv_text.parse_csv_field(field)
        )

    def test_round_trips_python_csv_writer_output(self, spark):
        rng, expected = random.Random(3), {}
        for _ in range(2000):
            row = [
                "".join(rng.choices('a ,"\\🎁', k=rng.randrange(4))) for _ in range(3)
            ]
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
            expected[buffer.getvalue()] = tuple(field or None for field in row)
        assert_evaluates_to(spark, self.values(), expected)

    def test_malformed_quoting_returns_null(self, spark):
        assert_evaluates_to(
            spark,
            self.values(),
            dict.fromkeys(['"', 'a,"b', '"a""', '"a"b,c', '"a" ,c']),
        )


class TestJson:
    def test_validation_matches_python_on_fuzzed_objects(self, spark):
        def is_object(value: str) -> bool:
            try:
                return isinstance(json.loads(value), dict)
            except json.JSONDecodeError:
                return False

        valid_json = '{"a": [1, -2.5e3, {"b": "x\\"y\\\\"}], "c": {"d": null}, "e": true, "f": "g"}'
        rng, inputs = random.Random(4), set()
        for _ in range(6000):
            mutated = valid_json
            for _ in range(rng.randrange(1, 3)):
                position = rng.randrange(len(mutated) + 1)
                char = rng.choice('{}[],:"\\ 0\t')
                mutated = (
                    mutated[:position] + char + mutated[position + rng.randrange(3) :]
                )
            inputs.add(mutated)
        expected = {value: (is_object(value),) * 3 for value in inputs}
        assert (
            100
            < sum(valid_flags[0] for valid_flags in expected.values())
            < len(inputs) - 100
        )
        parsed_columns = [
            json_text.extract_json_values("value", {"c": ["c"], "f": ["f"]}),
            json_text.parse_json_struct("value", StructType.fromDDL("absent bigint")),
            json_text.json_members("value"),
        ]
        assert_evaluates_to(
            spark, array(*[parsed.isNotNull() for parsed in parsed_columns]), expected
        )

    def test_malformed_json_accepted_by_spark_returns_null(self, spark):
        extracted = json_text.extract_json_values("value", {"count": ["count"]})
        assert_evaluates_to(spark, extracted, dict.fromkeys(BROKEN_JSON))

    def test_extraction_preserves_key_order_and_distinguishes_null_from_string(
        self, spark
    ):
        extracted = json_text.extract_json_values(
            "value", {"whole": ["a"], "second": ["a", "z", 1]}
        )
        expected = {
            '{"a": {"z": [1, null], "b": 2}}': ('{"z":[1,null],"b":2}', None),
            '{"a": {"z": [1, "null"]}}': ('{"z":[1,"null"]}', "null"),
            '{"a": 1, "a": {"z": [1, 2]}}': ('{"z":[1,2]}', "2"),
        }
        assert_evaluates_to(spark, extracted, expected)

    def test_extraction_preserves_numeric_literals(self, spark):
        literals = [
            "12345678901234567890.5",
            "12345678.0",
            "1e400",
            "-0",
            "2.50",
            "1E-2",
        ]
        expected = {f'{{"b": "1.0", "a": {number}}}': number for number in literals}
        expected['{"a": {"n1": [true, 1.10, "n2.50 \\" 🎁", 7]}}'] = (
            '{"n1":[true,1.10,"n2.50 \\" 🎁",7]}'
        )
        expected['{"a": "1.50 \\"n1\\""}'] = '1.50 "n1"'
        assert_evaluates_to(
            spark, json_text.extract_json_values("value", {"a": ["a"]})["a"], expected
        )

    def test_input_cannot_spoof_end_sentinel(self, spark):
        sentinel = '{"tallyframe:end":""}'
        spoofed = [
            f'{{"a":"1"}},{sentinel}',
            f'{{"a":"1"}},{sentinel}]}}',
            '1],"tallyframe:items":[{}',
        ]
        assert_evaluates_to(
            spark,
            json_text.is_json_object("value"),
            dict.fromkeys([*spoofed, None], False),
        )

    def test_nested_fields_must_match_schema_types(self, spark):
        schema = StructType.fromDDL("a struct<b: array<bigint>>")
        invalid_arrays = [
            "[1.0]",
            '["1"]',
            '[""]',
            "[1e2]",
            "[[1]]",
            f"[{2**63}]",
            "1",
            '""',
            "{}",
        ]
        invalid_structs = [
            "[]",
            "[{}]",
            '""',
            "1",
            *(f'{{"b": {value}}}' for value in invalid_arrays),
        ]
        expected = {f'{{"a": {value}}}': None for value in invalid_structs}
        expected |= {
            '{"a": {"b": [2, null], "c": 1}}': (((2, None),),),
            '{"a": null}': (None,),
        }
        assert_evaluates_to(
            spark, json_text.parse_json_struct("value", schema), expected
        )

    def test_string_field_accepts_any_string_and_rejects_other_types(self, spark):
        non_strings = [
            "12",
            "-0.5",
            "1e999",
            "-1e999",
            "true",
            "false",
            "[]",
            '{"x":1,"x":2}',
        ]
        strings = [*non_strings, '"Infinity"', "null", "trueborn", "7 Isles", ""]
        expected = {f'{{"name": {value}}}': None for value in non_strings}
        expected |= {json.dumps({"name": name}): (name,) for name in [*strings, None]}
        expected |= {
            '{"name": 1, "name": "2"}': ("2",),
            '{"name": "1", "name": 2}': None,
        }
        parsed = json_text.parse_json_struct("value", StructType.fromDDL("name string"))
        assert_evaluates_to(spark, parsed, expected)

    def test_members_report_types_and_keep_last_duplicate_key(self, spark):
        member_types = transform(
            json_text.json_members("value"),
            lambda member: array(
                json_text.member_key(member), json_text.member_kind(member)
            ),
        )
        expected = {
            '{"a": 1, "b": "1", "a": 1.0}': (("a", "double"), ("b", "string")),
            f'{{"a": {"9" * 60}, "b": 1e999}}': (("a", "integer"), ("b", "double")),
            '{"a": {"x": 1, "x": 2}, "": null}': (("a", "struct"), ("", None)),
        }
        assert_evaluates_to(spark, member_types, expected)

    def test_serialization_escapes_only_required_characters(self, spark):
        expected = {
            '"\\/\n\x1fé🎁': '{"K":"\\"\\\\/\\n\\u001Fé🎁"}',
            "": '{"K":""}',
            None: "{}",
        }
        assert_evaluates_to(spark, json_text.to_json_object({"K": "value"}), expected)


class TestUserFunctions:
    def test_udf_casts_to_return_type_and_skips_nulls(self, spark):
        cubed = scalar_function(lambda number: number**3, "double")("value")
        assert evaluate(spark, cubed, [2, None, -(2**31), 2], "int") == [
            8,
            None,
            -(2.0**93),
            8,
        ]

    def test_udf_preserves_bigint_precision_with_nulls(self, spark):
        incremented = scalar_function(lambda number: number + 1, "bigint")("value")
        assert_evaluates_to(
            spark, incremented, {2**60: 2**60 + 1, None: None}, "bigint"
        )

    def test_udf_raises_on_return_type_mismatch(self, spark):
        with pytest.raises(PythonException, match="not a whole number"):
            evaluate(
                spark,
                scalar_function(lambda number: number / 2, "int")("value"),
                [1],
                "int",
            )

    def test_vectorized_udf_is_called_once_per_batch(self, spark):
        register_function(
            spark,
            "batch",
            lambda batch: [len(batch)] * len(batch),
            "int",
            takes_arrays=True,
        )
        batch_sizes_df = spark.range(500, numPartitions=1).selectExpr("batch(id)")
        assert rows_of(batch_sizes_df) == [(500,)] * 500

    def test_multi_column_udf_is_callable_from_sql(self, spark):
        register_function(spark, "repeated", lambda word, times: word * times, "string")
        df = make_df(spark, [("ab", 2), ("ab", None)], "word string, times int")
        assert rows_of(df.selectExpr("repeated(word, times)")) == [("abab",), (None,)]
