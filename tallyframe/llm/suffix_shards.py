"""Shard-local steps of prefix doubling: build rank pairs and map responses back to positions."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tallyframe.llm import arrays, packing

SHARD_SCHEMA = (
    "shard bigint, suffixes bigint, places binary, content binary, sample array<binary>"
)

# Maps each prefix length to the ranks and flags returned for the pairs that the shard emitted.
RankResponses = Mapping[int, np.ndarray]
# Reserved prefix length for the shard's own state: the positions unresolved in the final round,
# each with its pair index, or -1 if the pair occurs in the same shard under a smaller doc ID.
STATE_KEY = 0

_INITIAL_PREFIX_BYTES = 7
_RESOLVED = -1
_EMPTY_RESPONSES = np.zeros((2, 0), np.int64)


def prefix_lengths(length: int) -> list[int]:
    """Return the prefix length for each ranking round; each is at most twice the previous one."""
    lengths = [(length + 1) // 2, length]
    while lengths[0] > _INITIAL_PREFIX_BYTES:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class _Groups(NamedTuple):
    """A shard's suffixes in sorted order, grouped by equal prefixes, and each group's key."""

    suffixes: np.ndarray
    starts: np.ndarray
    keys: np.ndarray

    @classmethod
    def by(cls, keys: np.ndarray) -> "_Groups":
        """Group by non-negative ``keys``, which are overwritten to save memory."""
        position_bits = len(keys).bit_length()
        if int(keys.max()).bit_length() + position_bits < 64:
            suffixes = np.arange(len(keys))
            keys <<= position_bits
            keys |= suffixes
            keys.sort()
            np.bitwise_and(keys, 2**position_bits - 1, out=suffixes)
            keys >>= position_bits
        else:
            suffixes = np.argsort(keys)
            keys = keys[suffixes]
        starts = np.flatnonzero(arrays.is_run_start(keys))
        return cls(suffixes, starts, keys[starts])

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.suffixes))

    def by_position(self) -> np.ndarray:
        """Return the group ID of each suffix, indexed by position."""
        group_ids = np.empty(len(self.suffixes), np.int32)
        group_ids[self.suffixes] = np.arange(len(self.starts), dtype=np.int32).repeat(
            self.sizes()
        )
        return group_ids


class _DoublingRound(NamedTuple):
    """The groups for one prefix length, the unresolved (``open``) ones, and their rank pairs."""

    groups: _Groups
    open: np.ndarray
    left: np.ndarray
    right: np.ndarray


class Places(NamedTuple):
    """Each passage's source location and its byte ``offset`` within the shard."""

    offset: np.ndarray
    size: np.ndarray
    doc_id: np.ndarray
    version: np.ndarray
    start: np.ndarray

    @classmethod
    def of_row(cls, row: pa.Table) -> "Places":
        return cls(*packing.unpack(row["places"], len(cls._fields))[0])

    def take(self, rows: np.ndarray) -> "Places":
        return Places(*(values[rows] for values in self))

    def originals(self) -> "Places":
        """Deduplicate passages by content, keeping one with the smallest doc ID."""
        return self.take(arrays.is_run_start(self.offset))

    def later_spans(self, responses: RankResponses, length: int) -> pa.Table:
        """Return the spans of suffixes whose prefix occurs under a smaller doc ID in any shard."""
        positions, pair_indices = responses[STATE_KEY]
        _, has_earlier_match = responses.get(length, _EMPTY_RESPONSES)
        duplicates = positions[np.append(has_earlier_match > 0, True)[pair_indices]]
        originals = self.originals()
        offset = originals.offset[
            np.searchsorted(originals.offset, duplicates, "right") - 1
        ]
        is_span_start = arrays.is_run_start(offset)
        is_span_start[1:] |= np.diff(duplicates) > length
        starts = (duplicates - offset)[is_span_start]
        stops = (duplicates - offset)[np.roll(is_span_start, -1)] + length

        # The whole passage is a duplicate if an identical passage has a smaller doc ID.
        is_copy = (
            self.doc_id
            > originals.doc_id[np.searchsorted(originals.offset, self.offset)]
        )
        first, last = (
            np.searchsorted(offset[is_span_start], self.offset, side)
            for side in ("left", "right")
        )
        counts = np.where(is_copy, 0, last - first)
        copies = np.flatnonzero(is_copy)
        span_indices = arrays.concat_ranges(first, counts)
        sources = self.take(np.append(np.arange(len(counts)).repeat(counts), copies))
        columns = {
            "doc_id": sources.doc_id,
            "version": sources.version,
            "start": (
                sources.start + np.append(starts[span_indices], 0 * copies)
            ).astype(np.int32),
            "stop": (
                sources.start + np.append(stops[span_indices], self.size[copies])
            ).astype(np.int32),
        }
        return pa.table(columns)


@dataclass(frozen=True)
class Shard:
    """The concatenated bytes of distinct passages, compared in windows of ``length`` bytes."""

    places: Places
    data: np.ndarray
    length: int

    @classmethod
    def of_passages(cls, table: pa.Table, length: int) -> "Shard":
        contents = table["content"].combine_chunks().dictionary_encode()
        (data, offsets), indices = (
            arrays.get_bytes_and_offsets(contents.dictionary),
            contents.indices,
        )
        source_columns = (
            table[name].to_numpy() for name in ("doc_id", "version", "start")
        )
        locations = Places(offsets[indices], np.diff(offsets)[indices], *source_columns)
        return cls(
            locations.take(np.lexsort([locations.doc_id, locations.offset])),
            data,
            length,
        )

    @classmethod
    def of_row(cls, row: pa.Table, length: int) -> "Shard":
        data = np.frombuffer(zstandard.decompress(row["content"][0].as_py()), np.uint8)
        return cls(Places.of_row(row), data, length)

    def to_row(self, shard_id: int, sample_fraction: float) -> pa.RecordBatch:
        """Serialize the shard as a ``SHARD_SCHEMA`` row, with a sample of its suffixes."""
        rng = np.random.default_rng(shard_id)
        sample_size = rng.binomial(len(self.data), sample_fraction)
        sample = self._prefixes(self.length)[
            rng.integers(len(self.data), size=sample_size)
        ]
        columns = {
            "shard": [shard_id],
            "suffixes": [len(self.data)],
            "places": [packing.pack(self.places)],
            "content": [zstandard.compress(self.data.tobytes())],
            "sample": pa.array([sample.tolist()], pa.list_(pa.binary())),
        }
        return pa.record_batch(columns)

    def pairs(
        self, responses: RankResponses, prefix_length: int, boundaries: np.ndarray
    ) -> tuple[dict[str, pa.Array], bytes | None]:
        """Return the distinct unresolved pairs for ``prefix_length``, sorted and packed by range.

        Each pair carries metadata: whether it repeats in the shard or, in the final round, its
        smallest doc ID. The final round also returns the state to store under ``STATE_KEY``.
        """
        groups, unresolved, left, right = self._round(responses, prefix_length)
        metadata, state = groups.sizes() > 1, None
        if prefix_length == self.length:
            originals = self.places.originals()
            doc_ids = originals.doc_id.repeat(originals.size)
            group_ids = groups.by_position()
            metadata = np.minimum.reduceat(doc_ids[groups.suffixes], groups.starts)
            pair_indices = np.full(len(metadata), _RESOLVED)
            pair_indices[unresolved] = np.arange(len(unresolved))
            positions = np.flatnonzero((pair_indices != _RESOLVED)[group_ids])
            position_groups = group_ids[positions]
            is_duplicate = doc_ids[positions] > metadata[position_groups]
            state = packing.pack(
                [positions, np.where(is_duplicate, -1, pair_indices[position_groups])]
            )

        representatives = groups.suffixes[groups.starts[unresolved]]
        split_points = _count_smaller_suffixes(
            self._prefixes(prefix_length),
            representatives,
            boundaries.astype(f"S{prefix_length}"),
        )
        range_ids = np.arange(len(split_points) + 1).repeat(
            np.diff(split_points, prepend=0, append=len(representatives))
        )
        return (
            packing.pack_by_target(range_ids, [left, right, metadata[unresolved]]),
            state,
        )

    def _round(self, responses: RankResponses, prefix_length: int) -> _DoublingRound:
        """Recompute the rounds so far, which is cheaper than storing a rank for every position."""
        lengths = [
            length for length in prefix_lengths(self.length) if length <= prefix_length
        ]
        words = arrays.sliding_byte_windows(self.data, ">u8")[
            : len(self.data) - lengths[0] + 1
        ]
        groups = _Groups.by((words >> 64 - 8 * lengths[0]).view(np.int64))
        ranks = groups.keys
        for prev_length, next_length in pairwise(lengths):
            current = self._pair_up(
                groups, ranks, next_length - prev_length, next_length
            )
            if next_length < prefix_length:
                new_ranks, is_unique = responses.get(next_length, _EMPTY_RESPONSES)
                groups = current.groups
                ranks = np.full(len(current.groups.starts), _RESOLVED)
                ranks[current.open] = np.where(is_unique, _RESOLVED, new_ranks)
        return current

    def _pair_up(
        self, groups: _Groups, ranks: np.ndarray, offset: int, prefix_length: int
    ) -> _DoublingRound:
        group_ids = groups.by_position()
        bits = len(ranks).bit_length()
        keys = group_ids[:-offset].astype(np.int64) << bits | group_ids[offset:]
        # Suffixes whose prefix crosses a passage boundary go in a final group, which is excluded.
        passage_boundaries = self.places.originals().offset[1:]
        keys[passage_boundaries[:, None] - np.arange(1, prefix_length)] = (
            len(ranks) << bits
        )
        refined_groups = _Groups.by(keys)
        pairs = refined_groups.keys[: -1 if len(passage_boundaries) else None]
        left = ranks[pairs >> bits]
        right = ranks[pairs & (2**bits - 1)]
        unresolved = np.flatnonzero((left != _RESOLVED) & (right != _RESOLVED))
        return _DoublingRound(
            refined_groups, unresolved, left[unresolved], right[unresolved]
        )

    def _prefixes(self, prefix_length: int) -> np.ndarray:
        return arrays.sliding_byte_windows(self.data, f"S{prefix_length}")


def _count_smaller_suffixes(
    prefixes: np.ndarray, sorted_suffixes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count the ``sorted_suffixes`` that sort before each bound, using binary search."""
    counts = np.zeros(len(bounds), np.int64)
    for power in reversed(range(len(sorted_suffixes).bit_length())):
        probe = np.minimum(counts + 2**power, len(sorted_suffixes))
        counts = np.where(prefixes[sorted_suffixes[probe - 1]] < bounds, probe, counts)
    return counts
