"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Inserts and queries are batched so that each step is a single vectorized operation. Nodes arrive
in random order, and each layer contains the first sixteenth of the layer below it.
"""

from dataclasses import dataclass

import numpy as np

from tallyframe.llm import arrays

NEIGHBOURS = 16
BUILD_BEAM_WIDTH = 48
# At this beam width and above, use an exact brute-force scan, which is cheaper than graph search.
MAX_BEAM_WIDTH = 256
NO_NODE = -1

_VALUES_PER_STEP = 2**20
# Beam entries pack a distance, a node ID and an "expanded" bit, so they sort by distance.
_EMPTY_SLOT = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Graph:
    """An HNSW graph of float32 unit vectors, with adjacency lists per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the graph by inserting vectors in batches no larger than the current node count."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * NEIGHBOURS:
            sizes.append(sizes[-1] // NEIGHBOURS)
        max_degrees = [2 * NEIGHBOURS] + [NEIGHBOURS] * (len(sizes) - 1)
        graph = cls(
            vectors,
            [np.full(shape, NO_NODE, np.int32) for shape in zip(sizes, max_degrees)],
        )
        inserted = 1
        for level in reversed(range(len(sizes))):
            while inserted < sizes[level]:
                stop = min(2 * inserted, inserted + graph._batch_rows, sizes[level])
                graph._insert(np.arange(inserted, stop), level)
                inserted = stop
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int, min_similarity: float
    ) -> np.ndarray:
        """Return matches as a two-row array of query indices and node IDs.

        A match is a node in the query's final beam with a cosine of at least ``min_similarity``.
        """
        matches = [np.zeros((2, 0), np.int64)]
        use_graph = beam_width < MAX_BEAM_WIDTH
        batch_size = (
            self._batch_rows
            if use_graph
            else max(_VALUES_PER_STEP // len(self.vectors), 1)
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            if use_graph:
                nodes, similarities = self._explore(
                    batch, self._descend(batch, 0), 0, beam_width
                )
            else:
                nodes = np.argsort(-(dot_products := batch @ self.vectors.T))[
                    :, :beam_width
                ]
                similarities = np.take_along_axis(dot_products, nodes, axis=1)
            rows, cols = np.nonzero(
                (nodes != NO_NODE) & (similarities >= min_similarity)
            )
            matches.append(np.stack([start + rows, nodes[rows, cols]]))
        return np.hstack(matches)

    def close_links(self, min_similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the bottom-layer edges that meet ``min_similarity``, in both directions, sorted."""
        edges = []
        for start in range(0, len(self.vectors), self._batch_rows):
            rows = slice(start, start + self._batch_rows)
            links = self.layers[0][rows]
            source, slot = np.nonzero(
                self._similarities(self.vectors[rows], links) >= min_similarity
            )
            source, target = start + source, links[source, slot].astype(np.int64)
            edges += [source << 32 | target, target << 32 | source]
        return np.divmod(np.unique(np.concatenate(edges)), 2**32)

    @property
    def _batch_rows(self) -> int:
        return min(
            max(_VALUES_PER_STEP // (2 * NEIGHBOURS * self.vectors.shape[1]), 32), 512
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, dot_products)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point at ``level`` by greedy search of the layers above it."""
        entry_points = np.zeros((len(queries), 1), np.int64)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points, _ = self._explore(queries, entry_points, upper_level, 1)
        return entry_points

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer and return the nodes and similarities, nearest first.

        Each step expands the nearest unexpanded node in each beam, until none remain.
        """
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        active = np.arange(len(queries))
        candidates = entry_points
        while active.size:
            distances = (2 - self._similarities(queries[active], candidates)).view(
                np.uint32
            )
            packed = (
                distances.astype(np.uint64) << 32 | candidates.astype(np.uint64) << 1
            )
            merged = np.sort(
                np.hstack(
                    [beams[active], np.where(candidates < 0, _EMPTY_SLOT, packed)]
                )
            )
            # An evicted node is too distant to re-enter its beam, so deduplicating is sufficient.
            merged[:, :-1][merged[:, :-1] ^ merged[:, 1:] <= 1] = _EMPTY_SLOT
            beams[active] = merged = np.sort(merged)[:, :beam_width]
            is_unexpanded = merged & 1 == 0
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            nearest = is_unexpanded[has_unexpanded].argmax(axis=1)
            beams[active, nearest] |= 1
            candidates = self.layers[level][
                beams[active, nearest].astype(np.uint32) >> 1
            ]
        nodes = np.where(
            beams == _EMPTY_SLOT, NO_NODE, (beams.astype(np.uint32) >> 1).view(np.int32)
        )
        return nodes, 2 - (beams >> 32).astype(np.uint32).view(np.float32)

    def _insert(self, nodes: np.ndarray, top_level: int) -> None:
        vectors = self.vectors[nodes]
        # Nodes in this batch aren't reachable by search yet, so add them as candidates directly.
        batch_neighbours = nodes[
            np.argsort(-(vectors @ vectors.T))[:, : NEIGHBOURS + 1]
        ]
        batch_neighbours[batch_neighbours == nodes[:, None]] = NO_NODE
        entry_points = self._descend(vectors, top_level)
        for level in range(top_level, -1, -1):
            entry_points, _ = self._explore(
                vectors, entry_points, level, BUILD_BEAM_WIDTH
            )
            neighbours = self._diverse(
                nodes, np.hstack([entry_points, batch_neighbours]), NEIGHBOURS
            )
            self.layers[level][nodes, :NEIGHBOURS] = neighbours
            self._link_back(self.layers[level], nodes, neighbours)

    def _link_back(
        self, links: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, pruning any adjacency list that overflows."""
        slot, row = np.nonzero(neighbours.T != NO_NODE)
        order = np.argsort(neighbours[row, slot], kind="stable")
        targets, counts = np.unique(neighbours[row, slot], return_counts=True)
        target_idx = np.repeat(np.arange(len(targets)), counts)
        rank = arrays.concat_ranges(np.zeros_like(counts), counts)
        width = links.shape[1]
        new_links = np.full((len(targets), min(counts.max(), width)), NO_NODE)
        new_links[target_idx[rank < width], rank[rank < width]] = nodes[row[order]][
            rank < width
        ]

        candidates = -np.sort(-np.hstack([links[targets], new_links]))
        links[targets] = candidates[:, :width]
        overflow_rows = np.flatnonzero(candidates[:, width] != NO_NODE)
        for start in range(0, len(overflow_rows), self._batch_rows):
            rows = overflow_rows[start : start + self._batch_rows]
            links[targets[rows]] = self._diverse(targets[rows], candidates[rows], width)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours, nearest first, using the HNSW diversity heuristic.

        A candidate is selected only if it is closer to the node than to any selected neighbour.
        """
        similarities = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-similarities)
        candidates = np.take_along_axis(candidates, order, axis=1)
        vectors = self.vectors.take(candidates, axis=0)
        sorted_similarities = np.take_along_axis(similarities, order, axis=1)[
            :, None, :
        ]
        dominates = vectors @ vectors.transpose(0, 2, 1) >= sorted_similarities
        is_selected = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                is_selected[:, i, None] & dominates[:, i, i + 1 :]
            )
        selected_first = np.argsort(~is_selected, kind="stable")[:, :max_neighbours]
        return np.take_along_axis(
            np.where(is_selected, candidates, NO_NODE), selected_first, axis=1
        )
