"""Fuzz tests comparing column expressions with pure Python reference implementations.

All inputs are synthetic, including the deliberately malformed ones.
"""

import calendar
import json
import random
import re
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct

from tallyframe.functions import json_text, numbers, text, times
from tallyframe.functions.retail import COLORS
from tests.support import evaluate

NUM_SAMPLES = 5_000
# Letters with unusual case mappings, whitespace variants, and characters that need escaping.
FUZZ_CHARACTERS = [
    *"aZéßẞİıΣσǅǆﬁŉᾳ𐐨箱🎁\u0301",
    *"   \t\n\r\x00\x1f\x7f\x85\xa0\u2028",
    *"\"'\\/-$.",
]
FUZZ_CHARACTERS += [r"\uD83C\uDF81", *COLORS]


@pytest.fixture
def chance() -> random.Random:
    return random.Random(12)


@pytest.fixture
def texts(chance) -> list[str]:
    return [
        "".join(chance.choices(FUZZ_CHARACTERS, k=chance.randrange(9)))
        for _ in range(NUM_SAMPLES)
    ]


@pytest.fixture
def check(spark):
    def compare(
        expr: Column, reference: Callable, values: Iterable, dtype: str = "string"
    ) -> None:
        values = list(values)
        results = zip(
            values, evaluate(spark, expr, values, dtype), map(reference, values)
        )
        assert [
            (x, actual, expected)
            for x, actual, expected in results
            if actual != expected
        ] == []

    return compare


def mutate_text(chance: random.Random, value: str, characters: str) -> str:
    """Return the string unchanged or with one character randomly inserted, replaced or deleted."""
    if chance.random() < 0.4:
        return value
    index = chance.randrange(len(value) + 1)
    return (
        value[:index]
        + chance.choice(["", *characters])
        + value[index + chance.randrange(2) :]
    )


def test_case_conversion(check, texts):
    def reference(value: str) -> tuple:
        title = " ".join(word.capitalize() for word in value.split(" "))
        return value.lower(), value.lower().upper(), title

    check(array(*text.case_variants("value")), reference, texts)


def test_trimming_and_padding(check, texts):
    def reference(value: str) -> tuple:
        trimmed = value.lstrip(" "), value.rstrip(" "), value.strip(" ")
        return *trimmed, value[:3].rjust(3), value[:10].ljust(10)

    padded = text.pad_or_truncate("value", 3, align="right"), text.pad_or_truncate(
        "value", 10
    )
    check(array(*text.trim_variants("value"), *padded), reference, texts)


def test_keyword_matching_translation_and_splitting(check, texts):
    def reference(value: str) -> tuple:
        positions = [value.find(color) + 1 for color in COLORS]
        _, first = min(
            ((pos, c) for pos, c in zip(positions, COLORS) if pos), default=(0, "")
        )
        masked = re.sub("|".join(COLORS), "COLOR", value)
        translated = value.translate(str.maketrans("LET🎁", "137!"))
        return *positions, first, masked, translated, tuple(value.split(" "))

    expr = struct(
        *text.keyword_positions("value", COLORS),
        text.extract_first_keyword("value", COLORS),
        text.mask_keywords("value", COLORS, "COLOR"),
        text.translate_characters("value", "LET🎁", "137!"),
        text.split_words("value"),
    )
    check(expr, reference, texts)


def test_strings_round_trip_through_json(check, texts):
    serialized = json_text.to_json_object({"K": "value"})
    check(
        json_text.extract_json_values(serialized, {"read": ["K"]})["read"], str, texts
    )


def test_json_paths(check, chance, texts):
    def generate_value(depth: int) -> object:
        scalars = [
            None,
            True,
            chance.randrange(-(10**20), 10**20),
            12.5,
            chance.choice(texts),
        ]
        if not depth or chance.random() < 0.3:
            return chance.choice(scalars)
        items = [generate_value(depth - 1) for _ in range(chance.randrange(4))]
        return chance.choice([items, dict(zip(chance.sample("azA", 3), items))])

    def to_string(value: object) -> str | None:
        if value is None or isinstance(value, str):
            return value
        compact = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        return compact.replace("\\u001f", "\\u001F")

    def reference(message: str) -> tuple:
        payload = json.loads(message)["key"]
        items = payload.get("a") if isinstance(payload, dict) else None
        second_item = items[1] if isinstance(items, list) and len(items) > 1 else None
        return to_string(payload), to_string(second_item)

    formats = [{}, {"ensure_ascii": False}, {"indent": 1}]
    messages = [
        json.dumps({"key": generate_value(3)}, **chance.choice(formats))
        for _ in range(NUM_SAMPLES)
    ]
    paths = {"whole": ["key"], "second": ["key", "a", 1]}
    check(json_text.extract_json_values("value", paths), reference, messages)


def test_parses_month_first_timestamps(check, chance):
    def reference(value: str) -> datetime | None:
        if not (
            match := re.fullmatch(r"(?a)(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d)", value)
        ):
            return None
        month, day, year, hour, minute = map(int, match.groups())
        try:
            return datetime(year, month, day, hour, minute)
        except ValueError:
            return None

    def generate_value() -> str:
        parts = map(chance.randrange, (14, 33, 2500, 25, 62))
        return mutate_text(
            chance, "{}/{}/{:04} {}:{:02}".format(*parts), "09/ :-+TZ.٣\n"
        )

    values = [generate_value() for _ in range(NUM_SAMPLES)]
    check(times.parse_time("value", times.MONTH_FIRST_TIME), reference, values)


@pytest.mark.parametrize(
    "other", [date(2016, 2, 29), date(2017, 2, 28), date(2017, 5, 30)]
)
def test_months_apart(check, other):
    def reference(day: date) -> float:
        both_month_end = all(
            d.day == calendar.monthrange(d.year, d.month)[1] for d in (day, other)
        )
        months = 12 * (day.year - other.year) + day.month - other.month
        return round(months + (0 if both_month_end else (day.day - other.day) / 31), 8)

    dates = [date(2015, 1, 1) + timedelta(offset) for offset in range(1500)]
    check(times.months_apart("value", lit(other)), reference, dates, "date")


def test_parses_padded_integers(check, chance):
    def reference(value: str) -> int | None:
        is_integer = re.fullmatch(r"(?a)\s*[+-]?\d+\s*", value)
        return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None

    def generate_value() -> str:
        number = chance.choice([0, 2**31, 2**63, -(2**63)]) + chance.randrange(-2, 3)
        return mutate_text(chance, str(number), " \t\n\v\f\r\x00\x1c\xa0+-.0eL_٣")

    values = [generate_value() for _ in range(NUM_SAMPLES)]
    check(numbers.parse_integer("value", allow_padding=True), reference, values)


def test_rounding(check, chance):
    def reference(price: float) -> tuple:
        rounded = [
            float(Decimal(price).quantize(1, mode))
            for mode in (ROUND_HALF_UP, ROUND_HALF_EVEN)
        ]
        return *rounded, Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    bounds = [10 ** chance.randrange(1, 14) for _ in range(NUM_SAMPLES)]
    prices = [
        chance.randrange(-bound, bound) / chance.choice([2, 200, 1000, 7])
        for bound in bounds
    ]
    rounding_funcs = numbers.round_half_up, numbers.round_half_even, numbers.to_cents
    check(
        struct(*[func("value") for func in rounding_funcs]), reference, prices, "double"
    )
