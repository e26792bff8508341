"""Cleaning documents line by line, and rejecting those of which too little is left.

Everything is an expression over one row's own lines and words: no shuffle and no Python.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyframe.functions.columns import bind_once
from tallyframe.llm.rows import WORD_PATTERN, text_or_empty, with_struct_fields

# Phrases that mark a short line as the frame of a web page rather than its content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "licensed under",
    "released under the",
    "subscribe to our newsletter",
)
# Labels of menus and links, when they are all that a line says.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact us",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
)
REMOVAL_REASONS = ("navigation", "boilerplate", "punctuation")

_SYMBOL = "[#*$%&|<>]"
_MENU_SEPARATOR = "[|>»›•·](?: |$)"
_NOISE = "[#*$%&|<>!?]"
_SENTENCE_END = r"""[.!?:…。！？؟।]["'”’»)\]]*\s*\z"""
_INNER_SENTENCE_END = r"[.!?] \p{Lu}|[。！？]"
_ENDING_CHARACTERS = 12
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """The thresholds for lines, and then for documents. Shares are in percent."""

    separators_per_hundred_words: int = 25
    noise_per_hundred_words: int = 100
    paragraph_sentences: int = 2
    boilerplate_characters: int = 200
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    menu_labels: Sequence[str] = MENU_LABELS
    least_words: int = 50
    most_repeat_percent: int = 50
    most_lost_percent: int = 50


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Add each whole text's ``clean_text``, the verdict ``kept``, and the figures behind both.

    A line is removed for the first of these faults, which ``n_<fault>_lines`` count:

    * ``navigation``: it is a menu label, or dense with separators such as ``|`` and ``»``;
    * ``boilerplate``: it is short and holds one of the phrases;
    * ``punctuation``: it has more signs like ``#`` and ``!`` than words, or it doesn't end like a
      sentence and has too few finished ones to be a paragraph that is merely cut off.

    Lines without a word stay. A document is rejected if ``lost_chars``, the characters of removed
    lines, exceed their share of all lines' characters, or if ``base_failed``: the text as given
    has too few ``n_words``, or too many of them are ``n_repeat_words``, which lie in a window of
    three words that occurs twice. ``word_chars``, ``n_symbols`` and ``n_dup_lines`` (lines with a
    word that equal an earlier line) describe the given text too.

    A null text counts as empty, and so has too few words. Rows are judged one by one: repeated
    rows repeat, and an empty table stays empty. Columns named like the new ones are replaced.
    """
    content = text_or_empty(text)
    words = regexp_extract_all(content, lit(WORD_PATTERN), 0)
    lines = split(content, "\n")
    judged = transform(
        lines, lambda line: _build_struct(line=line, fault=_classify_line(line, rules))
    )

    def figures(parts: Column) -> Column:
        return _build_struct(
            **_compute_word_metrics(content, parts["words"]),
            **_compute_line_metrics(parts["lines"]),
        )

    measured = with_struct_fields(
        docs, bind_once(_build_struct(words=words, lines=judged), figures)
    )
    n_words = col("n_words")
    repeats_itself = 100 * col("n_repeat_words") > rules.most_repeat_percent * n_words
    base_failed = (n_words < rules.least_words) | repeats_itself
    loses_too_much = 100 * col("lost_chars") > rules.most_lost_percent * col(
        "line_chars"
    )
    verdicts = {"base_failed": base_failed, "kept": ~base_failed & ~loses_too_much}
    return measured.withColumns(verdicts)


def _classify_line(line: Column, rules: QualityRules) -> Column:
    def is_dense(pattern: str, per_hundred_words: int) -> Column:
        words = regexp_count(line, lit(WORD_PATTERN))
        found = regexp_count(line, lit(pattern)).cast("bigint")
        return bind_once(
            found,
            lambda n: (n > 1) & (100 * n > per_hundred_words * words.cast("bigint")),
        )

    is_label = line.rlike(
        rf"(?i)\A\s*+{_build_phrase_pattern(rules.menu_labels)}[\s\p{{P}}»›>]*+\z"
    )
    is_short = length(line) <= rules.boilerplate_characters
    has_phrase = line.rlike(f"(?i){_build_phrase_pattern(rules.boilerplate_phrases)}")
    ending = right(rtrim(line, lit(" \t\r")), lit(_ENDING_CHARACTERS))
    is_fragment = (
        regexp_count(line, lit(_INNER_SENTENCE_END)) < rules.paragraph_sentences
    )
    is_noisy = is_dense(_NOISE, rules.noise_per_hundred_words)
    is_menu = is_label | is_dense(_MENU_SEPARATOR, rules.separators_per_hundred_words)
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu, "navigation")
        .when(is_short & has_phrase, "boilerplate")
        .when((~ending.rlike(_SENTENCE_END) & is_fragment) | is_noisy, "punctuation")
    )


def _compute_word_metrics(content: Column, words: Column) -> dict[str, Column]:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(content, lit(_SYMBOL)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def _compute_line_metrics(lines: Column) -> dict[str, Column]:
    def with_fault(fault: str | None) -> Column:
        return F.filter(lines, lambda judged: judged["fault"].eqNullSafe(fault))["line"]

    def characters(texts: Column) -> Column:
        return length(array_join(texts, ""))

    worded = F.filter(lines["line"], lambda line: line.rlike(WORD_PATTERN))
    removed = F.filter(lines, lambda judged: judged["fault"].isNotNull())["line"]
    counts = {
        "n_dup_lines": bind_once(
            worded, lambda found: size(found) - size(array_distinct(found))
        ),
        **{f"n_{fault}_lines": size(with_fault(fault)) for fault in REMOVAL_REASONS},
        "line_chars": characters(lines["line"]),
        "lost_chars": characters(removed),
    }
    figures = {name: count.cast("bigint") for name, count in counts.items()}
    return {**figures, "clean_text": array_join(with_fault(None), "\n")}


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows brings equal ones together, in less than quadratic time."""

    def window_at(_: Column, start: Column) -> Column:
        members = [words[start + offset] for offset in range(_WINDOW_WORDS)]
        return _build_struct(words=concat_ws(" ", *members), start=start)

    def repeated(windows: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before, after = (get(windows, place + step)["words"] for step in (-1, 1))
            return (window["words"] == before) | (window["words"] == after)

        return F.filter(windows, has_twin)["start"]

    firsts = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    starts = bind_once(sort_array(transform(firsts, window_at)), repeated)
    places = transform(
        starts, lambda start: sequence(start, start + (_WINDOW_WORDS - 1))
    )
    return size(array_distinct(flatten(places)))


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _build_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
