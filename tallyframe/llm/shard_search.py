"""Vector similarity search within a shard or between two shards, run in a single task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyframe.llm import arrays
from tallyframe.llm.components import union_components
from tallyframe.llm.hnsw import NEIGHBOURS, MAX_BEAM_WIDTH, Graph

# A matched vector, its component root and link count, the max beam width and the min recall.
SEARCH_RESULT_SCHEMA = (
    "node bigint, root bigint, links bigint, beam bigint, recall double"
)

Edges = tuple[np.ndarray, np.ndarray]

_AUDIT_QUERIES = 300
_AUDIT_BATCH_ROWS = 16
# float32 can underestimate cosine similarity by this much. Candidates are verified in float64.
_ROUNDING_TOLERANCE = 1e-4
_MAX_VISITED_PAIRS = 2**22
_VALUES_PER_STEP = 2**21


@dataclass(frozen=True)
class Shard:
    """A shard's float64 vectors, their L2 norms and its HNSW graph."""

    vectors: np.ndarray
    lengths: np.ndarray
    graph: Graph

    @classmethod
    def of(cls, table: pa.Table) -> "Shard":
        """Load a shard from the ``vector`` column, building the graph if ``links`` is absent."""
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )
        # Scaling by powers of two is exact and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None], dtype=float
        )
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = _normalize_vectors(vectors)
        if "links" not in table.column_names:
            return cls(vectors, norms, Graph.build(unit_vectors))
        links = table["links"].combine_chunks()
        values = links.flatten().to_numpy()
        counts = links.value_lengths().to_numpy()
        layer_ends = range(2 * NEIGHBOURS, counts.max() + 1, NEIGHBOURS)
        offsets = np.cumsum(counts) - counts
        layers = [
            values[offsets[counts >= end, None] + np.arange(start, end)]
            for start, end in zip([0, *layer_ends], layer_ends)
        ]
        return cls(vectors, norms, Graph(unit_vectors, layers))

    def links(self) -> pa.Array:
        """Return each node's adjacency lists, concatenated from the bottom layer up."""
        layers = self.graph.layers
        sources = np.concatenate(
            [np.indices(layer.shape)[0].ravel() for layer in layers]
        )
        values = np.concatenate([layer.ravel() for layer in layers])[
            arrays.stable_argsort(sources)
        ]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(np.bincount(sources))), values
        )


class RangeSearch:
    """Search a shard for all nodes with cosine similarity to a query of at least ``threshold``."""

    def __init__(self, shard: Shard, threshold: float):
        self._shard = shard
        self._threshold = threshold
        self._size = len(shard.vectors)
        # Two matches for the same query are at most twice the threshold angle apart.
        sources, self._targets = shard.graph.close_links(
            2 * threshold**2 - 1 - _ROUNDING_TOLERANCE
        )
        self._degrees = np.bincount(sources, minlength=self._size)
        self._first_links = np.cumsum(self._degrees) - self._degrees
        self._step = max(_VALUES_PER_STEP // shard.vectors.shape[1], 1)

    def audit(
        self, queries: np.ndarray, beam_width: int, target_recall: float
    ) -> tuple[int, float]:
        """Increase ``beam_width`` until recall against brute force reaches ``target_recall``.

        Recall is measured on sampled queries and, since few of those may have matches, on
        synthetic probes just within the threshold of a node. Both sets must meet the target.
        Queries are weighted equally so that large clusters cannot mask missed pairs. Tuning
        also stops once the width reaches ``MAX_BEAM_WIDTH``.
        """
        rng = np.random.default_rng(len(queries))
        node_vectors = self._shard.graph.vectors
        sampled_queries = rng.choice(
            queries, min(_AUDIT_QUERIES, len(queries)), replace=False
        )
        probes = _generate_probe_vectors(
            rng.choice(node_vectors, _AUDIT_QUERIES), self._threshold, rng
        )
        eval_sets = []
        for sample in (sampled_queries, probes):
            batches = np.array_split(
                _normalize_vectors(sample), len(sample) // _AUDIT_BATCH_ROWS + 1
            )
            n_expected = np.concatenate(
                [
                    (batch @ node_vectors.T >= self._threshold).sum(1)
                    for batch in batches
                ]
            )
            eval_sets += (
                [(sample[n_expected > 0], n_expected[n_expected > 0])]
                if n_expected.any()
                else []
            )

        def compute_recall(sample: np.ndarray, n_expected: np.ndarray) -> float:
            edges = self.links(sample, self.hits(sample, beam_width))
            n_found = sum(
                np.bincount(query_ids, minlength=len(n_expected))
                for query_ids, _ in edges
            )
            return float(np.minimum(n_found / n_expected, 1).mean())

        while True:
            min_recall = min(
                (compute_recall(*eval_set) for eval_set in eval_sets), default=1.0
            )
            if min_recall >= target_recall or beam_width >= MAX_BEAM_WIDTH:
                return beam_width, min_recall
            beam_width += (beam_width + 1) // 2

    def hits(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return beam search hits within the threshold as two rows: query and node indices."""
        return self._shard.graph.search(
            _normalize_vectors(queries),
            beam_width,
            self._threshold - _ROUNDING_TOLERANCE,
        )

    def links(self, queries: np.ndarray, hits: np.ndarray) -> Iterator[Edges]:
        """Yield matching (query, node) pairs in bounded batches, verified in float64.

        The beam may be too narrow to hold all of a query's matches, so the graph is traversed
        breadth-first from the initial ``hits`` until no new matches are found.
        """
        query_ids, inverse = np.unique(hits[0], return_inverse=True)
        seeds = np.sort(inverse * self._size + hits[1])
        batch_size = max(_MAX_VISITED_PAIRS // self._size, 1)
        for offset in range(0, len(query_ids), batch_size):
            batch_ids = query_ids[offset : offset + batch_size]
            start, stop = np.searchsorted(
                seeds, np.array([offset, offset + batch_size]) * self._size
            )
            for pairs in self._spread(
                queries[batch_ids], seeds[start:stop] - offset * self._size
            ):
                yield batch_ids[pairs // self._size], pairs % self._size

    def _spread(self, queries: np.ndarray, seeds: np.ndarray) -> Iterator[np.ndarray]:
        visited = np.zeros(len(queries) * self._size, bool)
        query_norms = np.linalg.norm(queries, axis=1)
        frontier = np.array_split(seeds, len(seeds) // self._step + 1)
        while True:
            matches = [seeds[:0]]
            for candidates in frontier:
                pairs = np.sort(candidates[~visited[candidates]])
                pairs = pairs[arrays.is_run_start(pairs)]
                visited[pairs] = True
                query_ids, node_ids = np.divmod(pairs, self._size)
                dot_products = np.einsum(
                    "ij,ij->i", queries[query_ids], self._shard.vectors[node_ids]
                )
                similarities = dot_products / (
                    query_norms[query_ids] * self._shard.lengths[node_ids]
                )
                matches.append(pairs[similarities >= self._threshold])
                yield matches[-1]
            if not any(map(len, matches)):
                return
            frontier = self._neighbours(np.concatenate(matches))

    def _neighbours(self, pairs: np.ndarray) -> Iterator[np.ndarray]:
        for batch in arrays.slice_by_size(
            self._degrees[pairs % self._size], self._step
        ):
            query_ids, node_ids = np.divmod(pairs[batch], self._size)
            edge_indices = arrays.concat_ranges(
                self._first_links[node_ids], self._degrees[node_ids]
            )
            yield np.repeat(
                query_ids * self._size, self._degrees[node_ids]
            ) + self._targets[edge_indices]


@dataclass(frozen=True)
class ShardSearch:
    """Similarity search over tables with ``node``, ``copies``, ``vector`` and ``links`` columns.

    Results follow ``SEARCH_RESULT_SCHEMA``.
    """

    threshold: float
    first_beam: int
    recall_target: float

    def within(self, table: pa.Table) -> pa.Table:
        """Find similar vectors within a single shard."""
        shard = Shard.of(table)
        search, hits, audit = self._query(shard, shard)
        seeds = np.hstack([hits, hits[::-1], np.diag_indices(table.num_rows)])
        edges = search.links(shard.vectors, seeds)
        return _build_result_table(
            table, ((a[a < b], b[a < b]) for a, b in edges), [audit]
        )

    def between(self, table: pa.Table, split_index: int) -> pa.Table:
        """Find similar vectors between the two shards on either side of ``split_index``."""
        if split_index in (0, table.num_rows):
            return _build_result_table(table, [], [(0, 1.0)])
        left = Shard.of(table[:split_index])
        right = Shard.of(table[split_index:])
        search, forward_hits, forward_audit = self._query(left, right)
        _, reverse_hits, reverse_audit = self._query(right, left)
        edges = search.links(
            left.vectors, np.hstack([forward_hits, reverse_hits[::-1]])
        )
        return _build_result_table(
            table,
            ((a, b + split_index) for a, b in edges),
            [forward_audit, reverse_audit],
        )

    def _query(
        self, queries: Shard, shard: Shard
    ) -> tuple[RangeSearch, np.ndarray, tuple]:
        search = RangeSearch(shard, self.threshold)
        beam_width, recall = search.audit(
            queries.vectors, self.first_beam, self.recall_target
        )
        return search, search.hits(queries.vectors, beam_width), (beam_width, recall)


def _build_result_table(
    table: pa.Table, edges: Iterable[Edges], audits: Iterable[tuple]
) -> pa.Table:
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for sources, targets in edges:
        np.add.at(link_counts, sources, copies[targets])
        np.add.at(link_counts, targets, copies[sources])
        union_components(roots, sources, targets)
    # Always emit the first vector so audit metrics are reported even when nothing matches.
    output_indices = np.union1d(0, np.flatnonzero(link_counts))
    beam_widths, recalls = zip(*audits)
    columns = {
        "node": nodes[output_indices],
        "root": nodes[roots[output_indices]],
        "links": link_counts[output_indices],
        "beam": np.full(len(output_indices), max(beam_widths)),
        "recall": np.full(len(output_indices), min(recalls)),
    }
    return pa.table(columns)


def _generate_probe_vectors(
    node_vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector so its similarity to the original is just over threshold."""
    directions = rng.standard_normal(node_vectors.shape)
    directions -= node_vectors * np.sum(
        directions * node_vectors, axis=1, keepdims=True
    )
    directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(min=1e-30)
    cosine = min(threshold + _ROUNDING_TOLERANCE, 1)
    return cosine * node_vectors + np.sqrt(1 - cosine**2) * directions


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
