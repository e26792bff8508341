"""Shortest paths and PageRank on a directed edge list with ``source`` and ``target`` columns.

Both algorithms run in supersteps of one join and one aggregation. Every node has a self-loop that
carries its state forward, so each step references the previous one only once. Multiple steps then
form a single plan that shuffles or broadcasts the edges once and ends in a checkpoint.
"""

from itertools import combinations_with_replacement, count, pairwise
from math import ceil, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit, try_divide

from tallyframe.operators.joins import SaltedRows, fits_broadcast, lookup_join
from tallyframe.operators.rowsets import union_by_name
from tallyframe.workspace import checkpoint

_HOPS_PER_CHECKPOINT = 4
_ITERATIONS_PER_CHECKPOINT = 10


class _PropagationGraph:
    """A graph's edges and self-loops, prepared for message passing."""

    def __init__(self, edges: DataFrame):
        nodes = edges.select(
            explode(array("source", "target")).alias("node")
        ).distinct()
        self_loops = nodes.withColumns({"target": col("node"), "stays": lit(True)})
        out_edges = edges.withColumnRenamed("source", "node").withColumn(
            "stays", lit(False)
        )
        self._links = checkpoint(
            union_by_name([out_edges, self_loops]).hint("rebalance")
        )
        self._salted = (
            None if fits_broadcast(self._links) else SaltedRows(self._links, ["node"])
        )
        self.nodes = self._links.filter("stays").select("node")

    def step(self, node_state: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Send each node's state along its edges and aggregate the messages by target node."""
        if self._salted:
            messages = self._salted.join(node_state)
        else:
            messages = node_state.join(broadcast(self._links), "node")
        return messages.groupBy(col("target").alias("node")).agg(*agg_exprs)


def shortest_path_lengths(edges: DataFrame, start: object) -> DataFrame:
    """Return each ``node`` with its minimum ``hops`` from ``start``, or null if unreachable."""
    valid_edges = edges.select("source", "target").dropna()
    graph = _PropagationGraph(valid_edges.distinct())
    visited = graph.nodes.filter(col("node") == start).withColumn("hops", lit(0))
    min_hops = F.min(col("hops") + (~col("stays")).cast("int")).alias("hops")
    for distance in count(_HOPS_PER_CHECKPOINT, _HOPS_PER_CHECKPOINT):
        for _ in range(_HOPS_PER_CHECKPOINT):
            visited = graph.step(visited, min_hops)
        visited = checkpoint(visited)
        if visited.filter(col("hops") == distance).isEmpty():
            break
    return (
        union_by_name([visited, graph.nodes])
        .groupBy("node")
        .agg(F.min("hops").alias("hops"))
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its weighted PageRank ``score`` (its stationary probability).

    With probability ``damping`` the random walk follows an edge, in proportion to its summed
    positive ``weight``. Otherwise, or at a dangling node, it teleports to a random node. The L1
    error of the scores is at most ``tolerance``.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    graph = _PropagationGraph(_transition_probabilities(edges))
    # Ranks are expected visit counts for one walk starting at each node, normalized at the end.
    # This handles teleportation and dangling nodes without a global sum in every iteration.
    ranks = graph.nodes.withColumn("visits", lit(1.0))
    max_iterations = log(tolerance * (1 - damping) / 2) / log(damping)
    for _ in range(ceil(max_iterations / _ITERATIONS_PER_CHECKPOINT)):
        ranks, residual, total = _extrapolate_ranks(
            _run_power_iterations(graph, ranks, damping)
        )
        if 2 * damping * residual <= tolerance * (1 - damping) * total:
            break
    return ranks.select("node", try_divide("visits", lit(total)).alias("score"))


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    valid_edges = (
        edges.select("source", "target", "weight").dropna().filter(col("weight") > 0)
    )
    weight_sum = F.sum(col("weight").cast("double"))
    edge_weights = checkpoint(
        valid_edges.groupBy("source", "target").agg(weight_sum.alias("weight"))
    )
    out_weights = edge_weights.groupBy("source").agg(weight_sum.alias("leaving"))
    probability = (col("weight") / col("leaving")).alias("chance")
    return lookup_join(edge_weights, out_weights, ["source"]).select(
        "source", "target", probability
    )


def _run_power_iterations(
    graph: _PropagationGraph, ranks: DataFrame, damping: float
) -> DataFrame:
    """Run a batch of power iterations, keeping each rank estimate as a separate column."""
    estimates = ranks
    previous_cols = []
    latest_col = "visits"
    for iteration in range(_ITERATIONS_PER_CHECKPOINT):
        previous_cols.append(
            expr(f"max(if(stays, {latest_col}, null))").alias(latest_col)
        )
        next_rank = expr(f"1 + {damping}D * zeroifnull(sum(chance * {latest_col}))")
        latest_col = f"visits_{iteration}"
        estimates = graph.step(estimates, *previous_cols, next_rank.alias(latest_col))
    return checkpoint(estimates)


def _extrapolate_ranks(estimates: DataFrame) -> tuple[DataFrame, float, float]:
    """Combine successive estimates to minimize the residual; return (ranks, residual, rank sum).

    Reduced rank extrapolation saves about two thirds of the iterations. The last estimate is used
    instead if its residual is smaller, so convergence is never slower than plain power iteration.
    """
    rank_cols = estimates.columns[1:]
    deltas = [f"({current} - {previous})" for previous, current in pairwise(rank_cols)]
    pairs = list(combinations_with_replacement(range(len(deltas)), 2))
    dot_products = [f"zeroifnull(sum({deltas[i]} * {deltas[j]}))" for i, j in pairs]
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    for (i, j), product in zip(pairs, estimates.selectExpr(*dot_products).first()):
        gram_matrix[i, j] = gram_matrix[j, i] = product
    # A small ridge term keeps the system nonsingular as the deltas approach zero.
    ridge = (1e-14 * gram_matrix.trace() or 1.0) * np.eye(len(deltas))
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(deltas)))
    weighted_df = estimates.withColumn("weights", lit(weights / weights.sum()))

    def build_weighted_sum(terms: list[str]) -> str:
        return " + ".join(
            f"weights[{index}] * {term}" for index, term in enumerate(terms)
        )

    candidates = {
        build_weighted_sum(rank_cols[1:]): build_weighted_sum(deltas),
        rank_cols[-1]: deltas[-1],
    }
    candidate_metrics = weighted_df.selectExpr(
        *[
            f"array(zeroifnull(sum(abs({delta}))), zeroifnull(sum({rank})))"
            for rank, delta in candidates.items()
        ]
    )
    (residual, total), best_expr = min(zip(candidate_metrics.first(), candidates))
    return weighted_df.selectExpr("node", f"{best_expr} AS visits"), residual, total
