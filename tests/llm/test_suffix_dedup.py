"""Test suffix-array deduplication against a brute-force substring index."""

import hashlib
import random

import pytest

from tallyframe.llm import queries, repeat_candidates
from tallyframe.llm.suffix_dedup import remove_duplicate_spans
from tallyframe.llm.suffix_shards import prefix_lengths
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_span_removal,
    generate_text,
    records,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


def assert_matches_reference(spark, rows, min_length=50, **options):
    result = remove_duplicate_spans(
        make_documents_df(spark, rows).repartition(3), min_length, **options
    )
    actual = result.select("doc_id", "removed_spans", "kept_bytes")
    assert_same_rows(actual, reference_span_removal(rows, min_length))


@pytest.mark.parametrize("length", [2, 7, 8, 50, 100, 257])
def test_prefix_length_at_most_doubles_per_round(length):
    lengths = prefix_lengths(length)
    assert lengths[0] <= 7 and lengths[-1] == length
    assert all(
        shorter < longer <= 2 * shorter for shorter, longer in zip(lengths, lengths[1:])
    )


def test_sample_documents_match_brute_force(spark, small_data):
    rows = read_stored_rows(small_data, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, kept_bytes in reference_span_removal(rows, 50):
        num_removed = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert 0 < sum(row[2] > 0 for row in expected) < len(rows)
    assert_same_rows(queries.repeated_passages(spark, small_data), expected)


@pytest.mark.parametrize("length", [5, 17, 50])
def test_matches_reference_across_many_shards_ranges_and_buckets(
    spark, monkeypatch, length
):
    monkeypatch.setattr(repeat_candidates, "TEXT_BYTES_PER_BUCKET", 4_000)
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab\x00é", k=rng.randint(1, length))) for _ in range(12)
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 16)))
        for doc_id in range(-40, 40)
    ]
    assert_matches_reference(spark, rows, length, shard_bytes=700, range_suffixes=900)


def test_removes_only_duplicate_spans_of_at_least_50_bytes(spark):
    shared = "".join(map(chr, range(48, 98)))
    rows = [
        (1, f"({shared})"),
        (2, f"[{shared}]"),
        (3, f"<{shared[:49]}!"),
        (4, shared[1:] * 2),
    ]
    actual = remove_duplicate_spans(make_documents_df(spark, rows)).select(
        "doc_id", "kept_text"
    )
    assert_same_rows(actual, [rows[0], (2, "[]"), *rows[2:]])


def test_handles_nulls_tied_ids_duplicate_rows_and_long_texts(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    long_text = generate_text(3, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
        *[
            (None, text),
            (None, other_text),
            (5, text),
            (5, text),
            (5, other_text + text),
            (6, other_text),
        ],
        *[
            (-(2**63), long_text),
            (2**63 - 1, long_text[:90_000] + "changed" + long_text[90_000:]),
        ],
        *[(7, text[:30]), (8, text[30:60]), (9, text + text), (9, "short")],
    ]
    assert_matches_reference(spark, rows, shard_bytes=50_000)


def test_keeps_only_first_occurrence_of_passage_shared_by_all_documents(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 12)
            + generate_text(-1_000, 60)
            + generate_text(doc_id + 500, 12),
        )
        for doc_id in range(400)
    ]
    assert_matches_reference(spark, rows, shard_bytes=20_000, range_suffixes=20_000)


def test_drops_partial_utf8_characters_and_preserves_input_columns(spark):
    shared = generate_text(4, 20)
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, f"é{shared}ä"), (2, f"a©{shared}öb")]),
        "kept_text",
    )
    row = records(remove_duplicate_spans(docs).filter("doc_id = 2"))[0]
    assert (row["kept_bytes"], row["kept_text"]) == (b"a\xc2\xb6b", "ab")
    assert row["content"] == row["version"] == row["_row"] == row["a.b"] == "mine"


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_duplicate_spans(make_documents_df(spark, []))) == []
