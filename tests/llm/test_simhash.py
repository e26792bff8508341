"""Test SimHash clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyframe.llm import queries
from tallyframe.llm.pigeonring import Ring, find_near_duplicate_components
from tallyframe.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_simhash,
    generate_text,
    reference_components,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows_of


def reference_component_roots(fingerprints: dict, max_distance: int = 4) -> dict:
    def is_near_duplicate(left, right):
        return (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance

    edges = [pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)]
    return reference_components(fingerprints, edges)


def random_bit_mask(rng: random.Random, num_bits: int, positions=range(64)) -> int:
    return sum(1 << position for position in rng.sample(positions, num_bits))


@pytest.mark.parametrize("corpus_size", [100, 10**8, 10**11])
@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_chains_match_exactly_the_pairs_within_hamming_distance(distance, corpus_size):
    ring = Ring.fitting(distance, corpus_size)
    rng = random.Random(distance)
    bit_counts = np.repeat(np.arange(distance + 2), 2_000)
    differences = np.array(
        [random_bit_mask(rng, count) for count in bit_counts], np.uint64
    )
    is_match = np.zeros(len(bit_counts), bool)
    for chain, (key_mask, _) in enumerate(ring.chains):
        candidates = np.flatnonzero(differences & np.uint64(key_mask) == 0)
        is_match[
            candidates[
                ring.are_near(np.full(len(candidates), chain), differences[candidates])
            ]
        ] = True
    assert (is_match == (bit_counts <= distance)).all()


def test_key_bits_increase_with_corpus_size():
    rings = [Ring.fitting(4, 10**power) for power in (3, 7, 9, 11)]
    assert [round(ring.key_bits) for ring in rings] == [21, 21, 28, 36]


@pytest.mark.parametrize("lane_rows", [7, 1_000])
def test_skewed_buckets_match_brute_force(spark, lane_rows):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = {
        rng.choice(centres) ^ random_bit_mask(rng, 5, range(0, 64, 2))
        for _ in range(300)
    }
    signed = {value - 2**63: value - 2**63 for value in values}
    expected = [
        (node, root)
        for node, root in reference_component_roots(signed).items()
        if node != root
    ]
    assert 100 < len(expected) < len(signed) - 10
    nodes = make_df(spark, [(node,) for node in signed], "node bigint")
    assert_same_rows(
        find_near_duplicate_components(nodes, 4, lane_rows=lane_rows), expected
    )


def test_sample_documents_match_brute_force(spark, medium_data):
    rows = read_stored_rows(medium_data, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = reference_component_roots(fingerprints)
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_duplicates(spark, medium_data), expected)


def test_handles_edge_case_texts_null_keys_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 70_000)]),
        (3, "ONE"),
        (3, "ONE"),
        (None, "one"),
    ]
    rows += [(None, "alone"), (4, "another text")]
    root_by_text = {None: 0, "": 0, EDGE_CASE_TEXTS[2]: 0, "one": 3}
    expected = [
        (doc_id, reference_simhash(text), root_by_text.get(text, doc_id))
        for doc_id, text in rows
    ]
    result = cluster_by_simhash(
        with_conflicting_columns(
            make_documents_df(spark, rows), "fingerprint", "component_id"
        )
    )
    actual = [
        (doc_id, value % 2**64, root) for doc_id, value, root, *_ in rows_of(result)
    ]
    assert_same_rows(actual, expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 50)
    rows = [
        (9, text),
        (4, text + " more"),
        (None, text),
        (7, other_text),
        (7, other_text),
        (7, "third"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, None), (None, "")]), "group", "identity"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = deduplicated.selectExpr("doc_id", "coalesce(text, '')", "stays")
    assert_same_rows(
        actual, [(*row, "mine") for row in (rows[1], rows[3], rows[5], (None, ""))]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(drop_near_duplicates(make_documents_df(spark, []))) == []
