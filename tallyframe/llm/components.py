"""Distributed connected components over an edge list that may not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tallyframe.llm.arrays import rebatch_by_rows
from tallyframe.llm.tasks import configure_executors
from tallyframe.operators.joins import Lookup
from tallyframe.workspace import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_BATCH = 500_000


def connected_components(
    edges: DataFrame, *, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``root``.

    ``edges`` has two integer columns. Self-loops and edges with a null endpoint are ignored. In
    each iteration, every node moves its edges to its smallest neighbour and relinks to that node's
    smallest neighbour (pointer jumping), then each task reduces its edges to star graphs. The edge
    count never grows, and the iteration count is roughly logarithmic in a component's diameter.
    """
    configure_executors(edges.sparkSession)

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_rows(batches, edges_per_batch):
            yield build_edge_batch(
                *reduce_to_star_edges(*(col.to_numpy() for col in table.columns))
            )

    valid_edges = edges.toDF("a", "b").filter("a != b")
    edges = valid_edges.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    while True:
        edges = checkpoint(edges)
        nodes = checkpoint(_summarize_node_roots(edges))
        if not nodes.filter("is_unsettled").count():
            return edges
        edges = _propagate_roots(edges, nodes.drop("is_unsettled"))
        edges = edges.mapInArrow(reduce_batches, EDGE_SCHEMA)


def with_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` (the minimum ``id`` per root); ``node`` must be unique."""
    joined = nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    joined = checkpoint(joined)
    component_stats = joined.groupBy("root").agg(F.min("id"), count("node"))
    multi_node = (
        component_stats.toDF("root", "component_id", "size")
        .filter("size > 1")
        .drop("size")
    )
    labeled = Lookup(multi_node).join(joined, ["root"], "left")
    return labeled.withColumn("component_id", coalesce("component_id", "id"))


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set that links each non-root node to its component's smallest node."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, *np.split(endpoint_indices, 2))
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges in place into ``roots``, which maps each index to its component's smallest."""
    while True:
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        if not roots_differ.any():
            return
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_edge_batch(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build a record batch of edges matching ``EDGE_SCHEMA``."""
    return pa.record_batch(
        {"node": nodes.astype(np.int64), "root": roots.astype(np.int64)}
    )


def _summarize_node_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``smallest`` root, flagging nodes that have several or are also roots."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, root)")
    min_root = F.min("root").alias("smallest")
    is_unconverged = count("node") > 1
    return (
        endpoints.groupBy("node")
        .agg(min_root, is_unconverged.alias("is_unsettled"))
        .dropna()
    )


def _propagate_roots(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Move each node's edges to its smallest root, then apply one pointer-jumping step.

    Both inputs are checkpointed, so Spark's skew join can split the edges of a high-degree root.
    """
    root_edges = (
        edges.join(nodes, "node").filter("root != smallest").select("smallest", "root")
    )
    two_hop_paths = (
        nodes.union(root_edges).toDF("start", "node").join(nodes, "node", "left")
    )
    return two_hop_paths.select("start", coalesce("smallest", "node")).toDF(
        "node", "root"
    )
