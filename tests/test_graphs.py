"""Test shortest paths and PageRank against reference results on small graphs."""

import random

import numpy as np
import pytest

from tallyframe.operators import joins
from tallyframe.operators.graphs import shortest_path_lengths, page_rank
from tallyframe.plans.network import flight_country_importance
from tests.support import assert_same_rows, make_df, rows_of, run_sql

EDGE_SCHEMA = "source string, target string, weight bigint"


def solve_page_rank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute reference PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    reset_probs = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T, reset_probs
            ),
        )
    )


def assert_scores_close(
    rows: list[tuple], expected: dict, tolerance: float = 1e-9
) -> None:
    assert sorted(node for node, _ in rows) == sorted(expected)
    assert sum(abs(score - expected[node]) for node, score in rows) <= tolerance


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_country_importance_matches_reference_page_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = run_sql(
        data_dir,
        "SELECT origin_country_name, dest_country_name, flight_count FROM flight_counts "
        "WHERE origin_country_name <> dest_country_name AND flight_count > 0",
    )
    assert_scores_close(
        rows_of(flight_country_importance(spark, data_dir)),
        solve_page_rank(rows_of(edges)),
    )


def test_page_rank_converges_on_long_directed_cycle(spark):
    edges = [(f"n{n}", f"n{(n + 1) % 30}", 1) for n in range(30)] + [
        ("outside", "n0", 1)
    ]
    scores_df = page_rank(
        make_df(spark, edges, EDGE_SCHEMA), damping=0.6, tolerance=1e-6
    )
    assert_scores_close(rows_of(scores_df), solve_page_rank(edges, 0.6), 1e-6)


def test_shortest_paths_follow_edge_direction_on_long_chain(spark):
    edges = [(f"n{n}", f"n{n + 1}", 1) for n in range(-1, 17)] + [
        ("n3", "n3", 1),
        ("n5", None, 1),
    ]
    expected = [("n-1", None), *((f"n{n}", n) for n in range(18))]
    assert_same_rows(
        shortest_path_lengths(make_df(spark, edges, EDGE_SCHEMA), "n0"), expected
    )


def test_all_nodes_are_unreachable_from_unknown_source(spark):
    distances_df = shortest_path_lengths(
        make_df(spark, [("a", "b", 1)], EDGE_SCHEMA), "elsewhere"
    )
    assert_same_rows(distances_df, [("a", None), ("b", None)])


def test_graphs_too_large_to_broadcast_match_reference_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(6)
    edges = [("hub", f"n{n}", rng.randrange(1, 9)) for n in range(300)]
    edges += [(f"n{n}", "hub", 1) for n in range(0, 300, 3)] + [
        ("n1", "end", 1),
        ("n1", "end", 2),
    ]
    edges_df = make_df(spark, edges, EDGE_SCHEMA)
    assert_scores_close(rows_of(page_rank(edges_df)), solve_page_rank(edges))
    expected = [("hub", 0), ("end", 2), *((f"n{n}", 1) for n in range(300))]
    assert_same_rows(shortest_path_lengths(edges_df, "hub"), expected)
