"""Prefilter that drops text that cannot be part of a long duplicate span before suffix sorting.

Each sliding window of the minimum span length has an anchor: its minimum-hash substring of about
half that length (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same
anchor, so a window whose anchor is unique in the corpus is also unique. Adjacent windows usually
share an anchor, giving about one anchor per thirteen 50-byte windows. Hash collisions can cause
false positives but never false negatives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tallyframe.llm import arrays, packing
from tallyframe.session import shuffle_partition_count

TEXT_BYTES_PER_BUCKET = 2**23
WINDOWS_PER_PASSAGE = 2**14

_PORTION_BYTES = 2**22
_CACHED_WINDOWS = 2**16


class _Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    doc_id: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    is_repeated: np.ndarray

    def take(self, rows: np.ndarray) -> "_Runs":
        return _Runs(*(values[rows] for values in self))


def find_candidate_passages(docs: DataFrame, window_size: int) -> DataFrame:
    """Find passages covering all occurrences of repeated substrings of ``window_size`` bytes.

    ``docs`` must have non-null ``doc_id`` and binary ``content`` columns. Each passage has a
    ``doc_id``, a zero-based ``start``, a ``size`` and a ``likeness`` (its minimum anchor hash).
    The more text two passages share, the more likely they are to have the same ``likeness``.
    """
    total_bytes = docs.agg(F.sum(length("content"))).first()[0] or 0
    n_buckets = total_bytes // TEXT_BYTES_PER_BUCKET + 1
    n_partitions = min(n_buckets, shuffle_partition_count(docs.sparkSession))

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.rebatch_by_bytes(batches, "content", _PORTION_BYTES):
            for runs in _iter_anchor_runs(table, window_size):
                yield _partition_by_anchor(runs, n_buckets)

    def filter_repeated_runs(bucket: pa.Table) -> pa.Table:
        runs = _mark_repeated(_unpack_runs(bucket))
        runs = runs.take(runs.is_repeated)
        return pa.table(_pack_blocks(runs, _bucket_by_position(runs, n_buckets)))

    def merge_runs(bucket: pa.Table) -> pa.Table:
        return _merge_runs_into_passages(_unpack_runs(bucket), window_size)

    block_schema = "target bigint, block binary"
    anchors_df = docs.select("doc_id", "content").mapInArrow(emit_anchors, block_schema)
    repeated_df = packing.group_round_robin(
        anchors_df, "target", n_partitions
    ).applyInArrow(filter_repeated_runs, block_schema)
    passage_schema = "doc_id bigint, start int, size int, likeness bigint"
    return packing.group_round_robin(repeated_df, "target", n_partitions).applyInArrow(
        merge_runs, passage_schema
    )


def _iter_anchor_runs(docs: pa.Table, window_size: int) -> Iterator[_Runs]:
    """Yield anchor runs in chunks of bounded size, even for a single very large document."""
    data, offsets = arrays.get_bytes_and_offsets(docs["content"].combine_chunks())
    n_windows = len(data) - window_size + 1
    for chunk_start in range(0, n_windows, 2 * _PORTION_BYTES):
        stop = min(chunk_start + 2 * _PORTION_BYTES, n_windows)
        anchor_batches = [
            _find_anchors(
                data, offsets, start, min(start + _CACHED_WINDOWS, stop), window_size
            )
            for start in range(chunk_start, stop, _CACHED_WINDOWS)
        ]
        starts, anchors = map(np.concatenate, zip(*anchor_batches))
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        counts = (
            np.minimum(
                np.append(starts[1:], stop), offsets[doc_indices + 1] - window_size + 1
            )
            - starts
        )
        doc_ids = docs["doc_id"].to_numpy()[doc_indices]
        is_repeated = np.zeros(len(doc_indices), bool)
        yield _Runs(
            doc_ids, starts - offsets[doc_indices], counts, anchors, is_repeated
        ).take(counts > 0)


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, start: int, stop: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and anchor hashes of windows in range that begin a new anchor or document."""
    anchor_bytes = window_size // 2 + 1
    n_candidates = window_size - anchor_bytes + 1
    words = arrays.sliding_byte_windows(data[start : stop + window_size - 1])
    words = words & np.uint64(256 ** min(anchor_bytes, 8) - 1)
    positions = np.arange(stop - start + n_candidates - 1, dtype=np.uint64)
    min_hashes = (
        words[: len(positions)] * arrays.GOLDEN_RATIO_64
    ) >> 32 << 32 | positions
    covered = 1
    while step := min(covered, n_candidates - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    is_new_run = arrays.is_run_start(min_hashes)
    is_new_run[offsets[slice(*np.searchsorted(offsets, [start, stop]))] - start] = True
    anchor_positions = (min_hashes[is_new_run] & (2**32 - 1)).view(np.int64)
    word_offsets = [*range(0, anchor_bytes - 8, 8), max(anchor_bytes - 8, 0)]
    return start + np.flatnonzero(is_new_run), arrays.hash_rows(
        *(words[anchor_positions + step] for step in word_offsets)
    )


def _partition_by_anchor(runs: _Runs, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition each anchor's first run. The rest are known repeats, so any bucket works."""
    runs = _mark_repeated(runs)
    anchor_buckets = ((runs.anchor >> 32) % n_buckets).view(np.int64)
    targets = np.where(
        arrays.is_run_start(runs.anchor),
        anchor_buckets,
        _bucket_by_position(runs, n_buckets),
    )
    truncated_hashes = (runs.anchor & (2**32 - 1)).view(np.int64)
    return pa.record_batch(
        _pack_blocks(runs._replace(anchor=truncated_hashes), targets)
    )


def _mark_repeated(runs: _Runs) -> _Runs:
    runs = runs.take(arrays.stable_argsort(runs.anchor))
    is_duplicate = ~arrays.is_singleton_run(arrays.is_run_start(runs.anchor))
    return runs._replace(is_repeated=is_duplicate | runs.is_repeated.astype(bool))


def _bucket_by_position(runs: _Runs, n_buckets: int) -> np.ndarray:
    segment_ids = runs.start // WINDOWS_PER_PASSAGE
    hashes = arrays.hash_rows(
        runs.doc_id.astype(np.uint64), segment_ids.astype(np.uint64)
    )
    return ((hashes >> 32) % n_buckets).view(np.int64)


def _pack_blocks(runs: _Runs, targets: np.ndarray) -> dict[str, pa.Array]:
    order = arrays.stable_argsort(targets, runs.doc_id)
    return packing.pack_by_target(targets[order], runs.take(order))


def _unpack_runs(bucket: pa.Table) -> _Runs:
    return _Runs(*packing.unpack(bucket["block"], len(_Runs._fields))[0])


def _merge_runs_into_passages(runs: _Runs, window_size: int) -> pa.Table:
    """Merge contiguous runs within the same document segment into passages."""
    runs = runs.take(arrays.stable_argsort(runs.doc_id, runs.start))
    ends = runs.start + runs.windows
    is_new_passage = arrays.is_run_start(runs.doc_id, runs.start // WINDOWS_PER_PASSAGE)
    is_new_passage[1:] |= runs.start[1:] > ends[:-1]
    start_indices = np.flatnonzero(is_new_passage)
    sizes = (
        np.maximum.reduceat(ends, start_indices)
        - runs.start[start_indices]
        + window_size
        - 1
    )
    columns = {
        "doc_id": runs.doc_id[start_indices],
        "start": runs.start[start_indices].astype(np.int32),
        "size": sizes.astype(np.int32),
        "likeness": np.minimum.reduceat(runs.anchor, start_indices),
    }
    return pa.table(columns)
