"""Link 64-bit fingerprints within a small Hamming distance, using the pigeonring principle.

Split a fingerprint into ``m`` segments arranged in a ring. If two fingerprints differ in at most
``d`` bits, some segment starts a chain whose first ``l`` segments contain at most ``l * d / m``
differing bits, for every ``l`` (Qin and Xiao, 2018). This prunes candidates in two stages:

* A chain within its distance budgets has several segments that match exactly. Each such choice of
  segments forms a bucket key, and fingerprints are compared only if they share a bucket.
* Within a bucket, the chain's cumulative distances are checked against their budgets. Only the
  pairs that pass get the full Hamming distance check.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tallyframe.llm import arrays
from tallyframe.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_edge_batch,
    reduce_to_star_edges,
    union_components,
)
from tallyframe.llm.tasks import configure_executors
from tallyframe.operators.joins import Lookup
from tallyframe.workspace import checkpoint

FINGERPRINT_BITS = 64
ROWS_PER_SUB_BUCKET = 1_000

_BUCKET_KEYS = ["chain", "key"]
_MIN_KEY_BITS = 20
_EXPECTED_COLLISIONS_PER_BUCKET = 16


@dataclass(frozen=True)
class Ring:
    """A pigeonring filter for a Hamming ``distance``, with chains of ``length`` of ``segments``."""

    distance: int
    segments: int
    length: int

    @classmethod
    def fitting(cls, distance: int, num_fingerprints: int) -> "Ring":
        """Choose the shortest chains whose keys limit collisions between unrelated fingerprints.

        Every chain length finds all links.
        """
        segments = min(2 * distance + 1, FINGERPRINT_BITS)
        required_bits = max(
            math.log2(num_fingerprints / _EXPECTED_COLLISIONS_PER_BUCKET + 1),
            _MIN_KEY_BITS,
        )
        rings = [cls(distance, segments, length) for length in range(1, segments + 1)]
        return next(
            (ring for ring in rings if ring.key_bits >= required_bits), rings[-1]
        )

    @property
    def budgets(self) -> list[int]:
        """The maximum number of differing bits allowed in each prefix of a chain."""
        return [
            count * self.distance // self.segments
            for count in range(1, self.length + 1)
        ]

    @property
    def key_bits(self) -> float:
        return (self.length - self.budgets[-1]) * FINGERPRINT_BITS / self.segments

    @cached_property
    def chains(self) -> list[tuple[int, list[int]]]:
        """The key mask and prefix masks for each start segment and choice of differing segments."""
        choices = [
            differing
            for differing in combinations(range(self.length), self.budgets[-1])
            if all(count <= self.budgets[i] for count, i in enumerate(differing, 1))
        ]
        chains = []
        for start in range(self.segments):
            masks = [
                self._mask((start + i) % self.segments) for i in range(self.length)
            ]
            prefixes = [sum(masks[: i + 1]) for i in range(self.length)]
            keys = [prefixes[-1] - sum(masks[i] for i in choice) for choice in choices]
            chains += [(key, prefixes) for key in keys]
        return chains

    def are_near(self, chain_ids: np.ndarray, diff_bits: np.ndarray) -> np.ndarray:
        """Return the indices of pairs within both their chain's budgets and the maximum distance."""
        candidates = np.arange(len(diff_bits))
        for masks, budget in zip(self._prefix_masks, self.budgets):
            prefix_distances = np.bitwise_count(
                diff_bits[candidates] & masks[chain_ids[candidates]]
            )
            candidates = candidates[prefix_distances <= budget]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.distance]

    @cached_property
    def _prefix_masks(self) -> np.ndarray:
        return np.array([prefixes for _, prefixes in self.chains], np.uint64).T

    def _mask(self, segment: int) -> int:
        return 2 ** ((segment + 1) * FINGERPRINT_BITS // self.segments) - 2 ** (
            segment * FINGERPRINT_BITS // self.segments
        )


def find_near_duplicate_components(
    fingerprints: DataFrame,
    distance: int,
    *,
    ring: Ring | None = None,
    lane_rows: int = ROWS_PER_SUB_BUCKET,
) -> DataFrame:
    """Return the :func:`connected_components` of the distinct fingerprints in column ``node``.

    Buckets larger than ``lane_rows`` are split into sub-buckets (the ``lane`` column), which are
    first searched independently. An oversized bucket usually holds one near-duplicate cluster,
    which this pass connects. Rows outside the bucket's largest component are then compared with
    every sub-bucket. No edge needed for connectivity is lost, no task holds more than two
    sub-buckets of a bucket, and tasks emit fewer edges than they read rows.
    """
    if not 0 <= distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits"
        )
    configure_executors(fingerprints.sparkSession)
    ring = ring or Ring.fitting(distance, fingerprints.count())
    masks = np.array([key for key, _ in ring.chains], np.uint64).view(np.int64).tolist()
    exploded = fingerprints.select("*", posexplode(lit(masks)).alias("chain", "mask"))
    entries = exploded.selectExpr("chain", "node & mask AS key", "node")

    sizes = entries.groupBy(*_BUCKET_KEYS).agg(
        _lanes(F.count("node"), lane_rows).alias("lanes")
    )
    oversized = Lookup(sizes.filter("lanes > 1"))
    entries = oversized.join(entries, _BUCKET_KEYS, "left").withColumn(
        "lane", _sub_bucket_id("lanes")
    )
    components = connected_components(
        _links(entries.withColumn("tile", col("lane")), ring)
    )
    if oversized.table.isEmpty():
        return components

    members = entries.filter("lanes > 1").join(components, "node", "left")
    members = checkpoint(members.withColumn("root", coalesce("root", "node")))
    return connected_components(
        components.union(
            _links(_build_cross_sub_bucket_tiles(members, lane_rows), ring)
        )
    )


def _lanes(num_rows: Column, lane_rows: int) -> Column:
    return ceil(num_rows / lane_rows)


def _sub_bucket_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), coalesce(count_col, lit(1)))


def _build_cross_sub_bucket_tiles(members: DataFrame, lane_rows: int) -> DataFrame:
    """Pair each sub-bucket with each sub-bucket of rows outside the bucket's largest component."""
    component_sizes = members.groupBy(*_BUCKET_KEYS, "root").count()
    largest = component_sizes.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        _lanes(F.sum("count") - F.max("count"), lane_rows).alias("outer_lanes"),
    )
    members = Lookup(largest.filter("outer_lanes > 0")).join(members, _BUCKET_KEYS)
    all_members = members.withColumn(
        "outer_lane", expr("explode(sequence(0, outer_lanes - 1))")
    )
    outside_largest = (
        members.filter("root != largest")
        .withColumn("outer_lane", _sub_bucket_id("outer_lanes"))
        .withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
    )
    return all_members.unionByName(outside_largest).withColumn(
        "tile", expr("outer_lane * lanes + lane")
    )


def _links(entries: DataFrame, ring: Ring) -> DataFrame:
    """Return edges connecting the near-duplicate fingerprints within each ``tile`` of a bucket."""
    tile_keys = [*_BUCKET_KEYS, "tile"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.concat_tables([*pending, pa.table(batch)])
            is_tile_start = arrays.is_run_start(
                *(table[name].to_numpy() for name in tile_keys)
            )
            last_start = np.flatnonzero(is_tile_start).max(initial=0)
            yield _search_tiles(
                table[:last_start], np.cumsum(is_tile_start[:last_start]), ring
            )
            pending = [table[last_start:]]
        for table in pending:
            yield _search_tiles(table, np.ones(table.num_rows, np.int64), ring)

    partitioned = entries.select(*tile_keys, "node").repartition(*tile_keys)
    return partitioned.sortWithinPartitions("key", "chain", "tile").mapInArrow(
        search_partition, EDGE_SCHEMA
    )


def _search_tiles(table: pa.Table, tile_ids: np.ndarray, ring: Ring) -> pa.RecordBatch:
    """Compare all row pairs within each tile, one offset at a time, and return star edges."""
    chain_ids = table["chain"].to_numpy()
    nodes = table["node"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    tile_ids = np.append(tile_ids, 0)
    roots = np.arange(len(nodes))
    left = np.arange(len(nodes))
    offset = 1
    while (left := left[tile_ids[left] == tile_ids[left + offset]]).size:
        matches = left[
            ring.are_near(
                chain_ids[left], fingerprints[left] ^ fingerprints[left + offset]
            )
        ]
        union_components(roots, matches, matches + offset)
        offset += 1
    linked = np.flatnonzero(roots != np.arange(len(nodes)))
    return build_edge_batch(*reduce_to_star_edges(nodes[linked], nodes[roots[linked]]))
