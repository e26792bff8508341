"""Test HNSW embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tallyframe.llm import queries
from tallyframe.llm.embedding_dedup import cluster_embeddings
from tallyframe.llm.hnsw import MAX_BEAM_WIDTH, Graph
from tallyframe.llm.shard_search import RangeSearch, Shard
from tests.llm.corpus import (
    reference_components,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows_of

SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    vec_ids = range(len(vectors))
    roots = reference_components(vec_ids, np.argwhere(adjacency).tolist())
    return [(i, int(adjacency[i].sum()) - 1, roots[i], roots[i] == i) for i in vec_ids]


def test_audit_increases_beam_width_to_meet_recall_target():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((3_000, 64))).astype(np.float32)
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [3_000, 187, 11]
    beam_width, recall = RangeSearch(Shard(vectors, np.ones(3_000), graph), 0.9).audit(
        vectors, 1, 0.95
    )
    assert 1 < beam_width < 100 and recall >= 0.95
    query_vectors = l2_normalize(
        vectors + 0.05 * rng.standard_normal(vectors.shape)
    ).astype(np.float32)
    assert np.equal(*graph.search(query_vectors, beam_width, 0.8)).sum() > 0.9 * len(
        query_vectors
    )
    assert np.equal(*graph.search(query_vectors, 1, 0.8)).sum() < 0.9 * len(
        query_vectors
    )
    assert np.equal(*graph.search(query_vectors, MAX_BEAM_WIDTH, 0.8)).sum() == len(
        query_vectors
    )


def test_borderline_pairs_dense_cluster_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((1_500, 32)))
    borderline = base_vectors[:400] + 0.085 * rng.standard_normal((400, 32))
    dense_cluster = base_vectors[400] + 0.02 * rng.standard_normal((900, 32))
    duplicates = [dense_cluster[:20], 3 * base_vectors[:9]]
    vectors = rng.permutation(
        np.vstack([base_vectors, borderline, dense_cluster, *duplicates])
    )
    df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = cluster_embeddings(df, shard_values=20_000, recall_target=0.99).toArrow()
    expected = reference_duplicate_groups(vectors)
    assert 200 < sum(degree == 1 for _, degree, *_ in expected) < 700
    assert_same_rows(result.select(RESULT_COLUMNS), expected)
    assert result["audited_recall"][0].as_py() >= 0.99


def test_diffuse_cluster_has_high_recall_and_no_extra_edges(spark):
    vectors = 1 + 0.4 * np.random.default_rng(3).standard_normal((1_500, 48))
    result = cluster_embeddings(make_df(spark, enumerate(vectors.tolist()), SCHEMA))
    actual = np.array(sorted(rows_of(result.select("vec_id", "n_links"))))[:, 1]
    expected = np.array(
        [degree for _, degree, *_ in reference_duplicate_groups(vectors)]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum() > 10_000


def test_sample_vectors_match_brute_force(spark, small_data):
    rows = sorted(read_stored_rows(small_data, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    result = queries.embedding_duplicates(spark, small_data)
    assert_same_rows(result.select(RESULT_COLUMNS), reference_duplicate_groups(vectors))


def test_handles_edge_case_vectors_null_keys_and_duplicate_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.1]),
    ]
    rows += [
        (30, [1.0, 1.0, 0.0]),
        (30, [1.0, 1.0, 0.0]),
        (30, [-1.0, 0.0]),
        (None, [5.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), 30, None]
    ]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    expected += [(30, 1, 30, True)] * 2
    df = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "n_links", "vector", "digest", "shard"
    )
    assert_same_rows(cluster_embeddings(df).select(RESULT_COLUMNS), expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert rows_of(cluster_embeddings(make_df(spark, [], SCHEMA))) == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_embeddings(make_df(spark, [], SCHEMA), 1.5)
