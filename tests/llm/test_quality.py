"""Test low-quality line removal, rejection of documents that lose too much text, and quality metrics."""

import re
from collections import Counter

from tallyframe.llm import queries
from tallyframe.llm.quality import REMOVAL_REASONS, QualityRules, clean_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    records,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, rows_of

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic web page lines mapped to their expected removal reason (None if the line is kept).
LINE_CASES = {
    "A plain sentence, which costs $5 or 3%.": None,
    'She said: "Is it so?"  \r': None,
    "これは文です。": None,
    "If a > b, the first of the two numbers is the larger one.": None,
    "   ": None,
    "One sentence. Another one. And a third that is cut": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop » Garden » Tools": "navigation",
    " Read more...": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if line.encode().strip()]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    size_metrics = len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))
    return *size_metrics, len(lines) - len(set(lines)), len(repeated), failed


def test_line_removal_reports_first_matching_reason(spark):
    for row in records(
        clean_documents(make_documents_df(spark, enumerate(LINE_CASES)))
    ):
        reason = LINE_CASES[row["text"]]
        assert [name for name in REMOVAL_REASONS if row[f"n_{name}_lines"]] == [
            reason
        ] * bool(reason), row
        assert row["clean_text"] == ("" if reason else row["text"])


def test_rejects_document_when_over_half_of_text_is_removed(spark):
    body = generate_text(1, 50)
    rows = [(extra, f"{body}\n{'x' * (len(body) + extra)}") for extra in (0, 1)]
    cleaned = clean_documents(make_documents_df(spark, rows)).select(
        "doc_id", "clean_text", "kept"
    )
    assert_same_rows(cleaned, [(0, body, True), (1, body, False)])
    strict_rules = QualityRules(
        most_lost_percent=10, boilerplate_phrases=(), menu_labels=()
    )
    assert (
        clean_documents(make_documents_df(spark, rows), strict_rules)
        .filter("kept")
        .isEmpty()
    )


def test_sample_metrics_match_reference_and_filter_agrees_with_labels(
    spark, medium_data
):
    result = queries.quality_verdicts(spark, medium_data)
    assert not any(
        keyword in physical_plan(result) for keyword in ("Exchange", "Python")
    )
    actual = result.toArrow()
    texts = read_stored_rows(medium_data, "documents", "doc_id", "text")
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in texts]
    assert_same_rows(actual.select(["doc_id", *METRIC_COLUMNS]), expected)

    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in actual.to_pylist()
        if not row["base_failed"]
    }
    labels = read_stored_rows(medium_data, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, kept_by_id[doc_id]) for doc_id, label in labels if doc_id in kept_by_id
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\n\n \na b c\n \nA b c\na b c",
        generate_text(1, 30_000) * 2,
        "!" * 50_000,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    cleaned = clean_documents(
        with_conflicting_columns(
            make_documents_df(spark, rows), "n_words", "KEPT", "words"
        )
    )
    expected = [
        (doc_id, *reference_metrics(text), False, "mine") for doc_id, text in rows
    ]
    assert_same_rows(
        cleaned.select("doc_id", *METRIC_COLUMNS, "kept", "words"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(clean_documents(make_documents_df(spark, []))) == []
