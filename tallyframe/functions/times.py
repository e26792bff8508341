"""Parsing and arithmetic for local dates and timestamps."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    from_json,
    lit,
    months_between,
    raise_error,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    unix_seconds,
    when,
)

from tallyframe.functions.columns import ColumnOrName, column

# Datetime formats for history exports, daily files, billing periods and due dates, respectively.
MONTH_FIRST_TIME = "M/d/yyyy H:mm"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"
ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "yyyy-dd-MM"

# Regexes for the format tokens that have a fixed syntax. Year 0000 is not a valid calendar year.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(["yy", "MM", "dd", "HH", "hh", "mm", "ss"], "[0-9]{2}"),
    **dict.fromkeys(["M", "d", "H", "h", "m", "s"], "[0-9]{1,2}"),
    **{"S" * digits: f"[0-9]{{{digits}}}" for digits in range(1, 10)},
    "MMM": "[A-Z][a-z]{2}",
}
# Pattern letters supported by Spark's parser, and tokens a plain cast can handle once reordered.
_FORMAT_LETTERS = "GyDMLdahKkHmsSVzOXxZ"
_CASTABLE_TOKENS = {"yyyy", "MM", "M", "dd", "d", "HH", "H", "mm", "ss"}
_FORMAT_TOKEN_RE = re.compile(r"(?s)'(?:[^']|'')*'|([A-Za-z])\1*|.")


def parse_time(text: ColumnOrName, *formats: str, strict: bool = False) -> Column:
    """Parse the entire string as a ``timestamp_ntz`` using the first matching format.

    Formats are Spark datetime patterns, with English names and ``yy`` covering 2000 to 2099.
    Invalid or non-matching input yields null, or fails the job if ``strict`` is set. Unlike
    ``to_timestamp``, the result is independent of the session's parser policy and of its time
    zone, which would shift timestamps that fall in a daylight saving gap.
    """
    if not formats:
        raise ValueError("give at least one layout")
    text = column(text)
    timestamp = coalesce(*[_read(text, fmt) for fmt in formats])
    if not strict:
        return timestamp
    error_message = concat(lit(f"not a time written as {' or '.join(formats)}: "), text)
    return when(text.isNotNull(), coalesce(timestamp, raise_error(error_message)))


def parse_date(text: ColumnOrName, *formats: str, strict: bool = False) -> Column:
    """Parse a string with :func:`parse_time` and cast the result to a date."""
    return parse_time(text, *formats, strict=strict).cast("date")


def parse_time_by_format(
    text: ColumnOrName, format_col: ColumnOrName, formats: Sequence[str]
) -> Column:
    """Apply :func:`parse_time` using each row's ``format_col``; null if it isn't in ``formats``."""
    return coalesce(
        *[when(column(format_col) == fmt, parse_time(text, fmt)) for fmt in formats]
    )


def format_year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or local timestamp as ``yyyy-MM``."""
    return substring_index(column(timestamp).cast("date").cast("string"), "-", 2)


def months_apart(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in months, to eight decimals, assuming 31-day months.

    The result is a whole number if the dates share a day of the month or are both month ends.
    """
    return months_between(column(end), column(start))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(column(timestamp)) / (24 * 60 * 60))
    return date_from_unix_date(epoch_days.cast("int"))


def _read(text: Column, fmt: str) -> Column:
    """Parse strings that match ``fmt`` exactly; Spark's parser alone is more lenient."""
    tokens = [match[0] for match in _FORMAT_TOKEN_RE.finditer(fmt)]
    fields = [token for token in tokens if token.isascii() and token.isalpha()]
    if (
        not fields
        or "'" in tokens
        or any(field[0] not in _FORMAT_LETTERS for field in fields)
    ):
        raise ValueError(
            f"layout {fmt!r} has no part, an unknown letter or an open quote"
        )
    regex = "".join(map(_format_token_to_regex, tokens))
    matched_text = when(text.rlike(rf"\A{regex}\z"), text)
    group_refs = {field[0]: f"${index}" for index, field in enumerate(fields, start=1)}
    is_castable = (
        {*fields} <= _CASTABLE_TOKENS
        and len(group_refs) == len(fields)
        and "[" not in tokens
    )
    if not (is_castable and group_refs.keys() >= {"y", "M", "d"}):
        # Only Spark's file formats expose non-throwing parsing without a time zone. The optional
        # suffix stops the legacy parser from matching, which some sessions report as a conflict.
        options = {"timestampNTZFormat": f"{fmt}[~]", "locale": "en-US"}
        json_record = to_json(struct(matched_text.alias("time")))
        return from_json(json_record, "time timestamp_ntz", options)["time"]
    if ISO_TIME.startswith(fmt):
        return matched_text.try_cast("timestamp_ntz")
    # Reorder numeric fields into ISO format and cast, which is several times faster than parsing.
    iso_replacement = "{y}-{M}-{d} {H}:{m}:{s}".format_map(
        {"H": "00", "m": "00", "s": "00", **group_refs}
    )
    return regexp_replace(text, rf"(?s)\A(?:{regex}|.*)\z", iso_replacement).try_cast(
        "timestamp_ntz"
    )


def _format_token_to_regex(piece: str) -> str:
    if piece.startswith("'"):
        return re.escape(piece[1:-1].replace("''", "'") or "'")
    if piece[0] in _FORMAT_LETTERS:
        return f"({_FORMAT_TOKEN_PATTERNS.get(piece, '.{1,40}')})"
    return {"[": "(?:", "]": ")?"}.get(piece, re.escape(piece))
