"""Test connected components, including with few edges per partition and broadcasting disabled."""

import random
from itertools import pairwise

from tallyframe.llm.components import connected_components
from tallyframe.operators import joins
from tests.llm.corpus import reference_components
from tests.support import assert_same_rows, make_df, rows_of


def assert_components(spark, edges):
    roots = reference_components({node for edge in edges for node in edge}, edges)
    edges_df = make_df(
        spark, [*edges, (None, 1), (2, None)], "a bigint, b bigint"
    ).repartition(8)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(connected_components(edges_df), expected)


def test_handles_long_path_star_graph_and_self_loop(spark):
    path = random.Random(1).sample(range(-300, 300), 600)
    star_edges = [(5_000, leaf) for leaf in range(1_000, 1_200)]
    assert_components(
        spark, [*pairwise(path), *star_edges, *star_edges, (9_000, 9_000)]
    )


def test_handles_edges_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(2)
    assert_components(
        spark, [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(connected_components(make_df(spark, [], "a bigint, b bigint"))) == []
