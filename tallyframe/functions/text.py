"""String expressions for case, padding, regexes, keywords and words. Positions count code points."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    initcap,
    instr,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    rtrim,
    split,
    translate,
    trim,
    upper,
)

from tallyframe.functions.columns import ColumnOrName, any_of, column


def case_variants(text: ColumnOrName) -> list[Column]:
    """Return ``lower_text``, ``upper_text`` and ``title_text`` using full Unicode case mappings.

    Uppercase is derived from lowercase, so strings that match in lowercase also match in uppercase.
    Title case treats only spaces as word boundaries.
    """
    lower = F.lower(column(text))
    return [
        lower.alias("lower_text"),
        # Without concat, Spark optimizes away the inner lower(), which breaks dotted capital I.
        upper(concat(lower, lit(""))).alias("upper_text"),
        initcap(column(text)).alias("title_text"),
    ]


def trim_variants(text: ColumnOrName) -> list[Column]:
    """Return ``left_trimmed``, ``right_trimmed`` and ``trimmed``; only spaces are removed."""
    text = column(text)
    return [
        ltrim(text).alias("left_trimmed"),
        rtrim(text).alias("right_trimmed"),
        trim(text).alias("trimmed"),
    ]


def pad_or_truncate(
    text: ColumnOrName, width: int, *, align: str = "left", filler: str = " "
) -> Column:
    """Pad to ``width``, aligned ``left`` or ``right``; truncate longer strings on the right."""
    if align not in ("left", "right"):
        raise ValueError(f"align must be 'left' or 'right', not {align!r}")
    pad = rpad if align == "left" else lpad
    return pad(column(text), width, filler)


def translate_characters(
    text: ColumnOrName, characters: str, replacements: str
) -> Column:
    """Replace each of ``characters`` with the character at the same index in ``replacements``.

    Rejects mappings for which ``translate`` would silently delete or ignore a character.
    """
    if len(characters) != len(replacements):
        raise ValueError("every character needs exactly one replacement")
    if len(set(zip(characters, replacements))) != len(set(characters)):
        raise ValueError("a character is mapped to two different replacements")
    return translate(column(text), characters, replacements)


def extract_first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from the first match of a Java regex; group 0 is the whole match.

    Returns an empty string if there is no match or the group does not participate in it.
    """
    return regexp_extract(column(text), pattern, group)


def extract_all_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from all non-overlapping matches into an array, left to right."""
    return regexp_extract_all(column(text), lit(pattern), group)


def replace_matches(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace all matches in a single pass; ``$1`` refers to the first capture group."""
    return regexp_replace(column(text), pattern, replacement)


def mask_keywords(text: ColumnOrName, keywords: Sequence[str], mask: str) -> Column:
    """Replace every keyword with ``mask``, left to right, including inside longer words."""
    escaped_mask = re.sub(r"[\\$]", r"\\\g<0>", mask)
    return replace_matches(text, _build_keyword_pattern(keywords), escaped_mask)


def extract_first_keyword(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Extract the leftmost keyword, or an empty string if none matches."""
    return extract_first_match(text, _build_keyword_pattern(keywords))


def contains_any(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether the string contains any keyword. Supports Parquet predicate pushdown."""
    return any_of(column(text).contains(keyword) for keyword in keywords)


def keyword_flags(text: ColumnOrName, keywords: Sequence[str]) -> list[Column]:
    """Return an ``is_<keyword>`` flag per keyword, true if the string contains it in uppercase."""
    return [
        column(text).contains(word.upper()).alias(f"is_{word.lower()}")
        for word in keywords
    ]


def keyword_positions(text: ColumnOrName, keywords: Sequence[str]) -> list[Column]:
    """Return a ``<keyword>_at`` column per keyword: its first 1-based position, or 0 if absent."""
    return [instr(column(text), word).alias(f"{word.lower()}_at") for word in keywords]


def split_words(text: ColumnOrName) -> Column:
    """Split on single spaces, keeping empty tokens so that rejoining restores the input."""
    return split(column(text), " ")


def coalesce_as_string(*values: ColumnOrName) -> Column:
    """Return the first non-null value as a string.

    A plain ``coalesce`` of strings and numbers would cast the strings to numbers and fail.
    """
    return coalesce(*[column(value).cast("string") for value in values])


def _build_keyword_pattern(keywords: Sequence[str]) -> str:
    if isinstance(keywords, str) or not keywords or not all(keywords):
        raise ValueError("give a list of non-empty keywords")
    return "|".join(re.escape(keyword) for keyword in keywords)
