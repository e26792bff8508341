"""Sort passage suffixes by their leading bytes, using distributed prefix doubling.

The rank of a suffix by its first ``n`` bytes and the rank of the suffix ``k <= n`` bytes later
form a pair. Sorting all pairs ranks the suffixes by their first ``n + k`` bytes (Manber and Myers,
1993). Prefixes of up to seven bytes serve as their own rank, so 50 bytes take three sorts: 13, 25
and 50. A suffix with a unique rank pair is resolved and is excluded from later sorts.

Passages are stored in shards of bounded size. Each round shuffles every shard's distinct pairs to
their range partitions, sorts and ranks each range, and shuffles the ranks back. Pairs are
deduplicated per shard, so frequent passages don't skew the ranges. Each shard recomputes the
positions of its pairs from its own content. No hashing is involved.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, monotonically_increasing_id

from tallyframe.llm import arrays, packing
from tallyframe.llm.suffix_shards import (
    STATE_KEY,
    SHARD_SCHEMA,
    Places,
    Shard,
    prefix_lengths,
)
from tallyframe.llm.tasks import configure_executors, release_unused_memory
from tallyframe.session import shuffle_partition_count
from tallyframe.workspace import checkpoint, release_shuffles, scratch_table

SHARD_BYTES = 2**20
SUFFIXES_PER_RANGE = 2**21
# Range boundaries are broadcast; if they would exceed this size, the ranges are widened instead.
BOUNDARY_BYTES = 64 * 2**20

_RANK_BITS_IN_RANGE = 36
_SAMPLES_PER_RANGE = 32
_BLOCK_SCHEMA = "shard bigint, size bigint, range bigint, block binary"


def find_duplicate_spans(
    passages: DataFrame,
    length: int,
    *,
    shard_bytes: int = SHARD_BYTES,
    range_suffixes: int = SUFFIXES_PER_RANGE,
) -> DataFrame:
    """Find spans covered by ``length``-byte substrings that also occur under a smaller ``doc_id``.

    Each passage has a ``doc_id``, a ``version`` that distinguishes rows with the same ID, a
    ``start`` offset in the document and its ``content``, all non-null. Fewer duplicate passages
    across partitions means less data is shuffled. The returned spans have ``doc_id``, ``version``,
    ``start`` and ``stop`` columns, and may overlap.
    """
    spark = passages.sparkSession
    configure_executors(spark)
    sample_fraction = min(_SAMPLES_PER_RANGE / range_suffixes, 1)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for shard_id, table in enumerate(
            arrays.rebatch_by_bytes(batches, "content", shard_bytes), first_id
        ):
            yield Shard.of_passages(table, length).to_row(shard_id, sample_fraction)
        release_unused_memory()

    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            materialized = stack.enter_context(scratch_table(df))
            release_shuffles(spark)
            return materialized

        eligible = passages.filter(F.length("content") >= length)
        shards = materialize(eligible.mapInArrow(build_shards, SHARD_SCHEMA))
        sorter = _Sorter.over(shards, length, range_suffixes)
        stack.callback(sorter.boundaries.unpersist)
        ranks = spark.createDataFrame([], _BLOCK_SCHEMA).limit(0)
        for prefix_len in prefix_lengths(length)[1:]:
            latest_ranks = materialize(
                sorter.rerank(
                    sorter.rank_pairs(ranks, prefix_len), prefix_len == length
                )
            )
            ranks = ranks.union(latest_ranks)
        return checkpoint(sorter.spans(latest_ranks))


@dataclass(frozen=True)
class _Sorter:
    """The Spark transformations that make up a prefix-doubling round."""

    shards: DataFrame
    boundaries: Broadcast
    length: int
    tasks: int

    @classmethod
    def over(cls, shards: DataFrame, length: int, range_suffixes: int) -> "_Sorter":
        """Create a sorter with range boundaries chosen from a sample and reused in every round."""
        spark = shards.sparkSession
        num_shards, num_suffixes = shards.agg(count("shard"), F.sum("suffixes")).first()
        range_scale = (
            num_suffixes or 0
        ) // range_suffixes * length // BOUNDARY_BYTES + 1
        stride = _SAMPLES_PER_RANGE * range_scale
        sample = shards.select(explode("sample").alias("prefix")).orderBy("prefix")
        split_points = sample.filter(
            monotonically_increasing_id() % stride == 0
        ).toArrow()["prefix"]
        boundaries = np.unique(np.array(split_points.to_pylist(), f"S{length}"))
        num_tasks = min(max(num_shards, 1), shuffle_partition_count(spark))
        projected = shards.select("shard", "places", "content")
        return cls(
            projected, spark.sparkContext.broadcast(boundaries), length, num_tasks
        )

    def rank_pairs(self, ranks: DataFrame, prefix_len: int) -> DataFrame:
        """Return each shard's distinct rank pairs for ``prefix_len`` bytes, one block per range."""
        boundaries, length = self.boundaries, self.length

        def emit_pairs(row: pa.Table, rank_blocks: pa.Table) -> pa.Table:
            shard_id = row["shard"][0].as_py()
            shard = Shard.of_row(row, length)
            blocks, state = shard.pairs(
                _group_by_prefix_length(rank_blocks), prefix_len, boundaries.value
            )
            tables = [
                _build_block_table(
                    shard_id, prefix_len, blocks["target"], blocks["block"]
                )
            ]
            if state is not None:
                tables.append(
                    _build_block_table(shard_id, STATE_KEY, [-1 - shard_id], [state])
                )
            return pa.concat_tables(tables)

        return self._with_answers(self.shards, ranks).applyInArrow(
            emit_pairs, _BLOCK_SCHEMA
        )

    def rerank(self, pairs: DataFrame, is_last_round: bool) -> DataFrame:
        """Sort each range and return a new rank and a flag for every pair.

        The flag means the pair is unique or, in the last round, also occurs under a smaller ID.
        """

        def sort_range(blocks: pa.Table) -> pa.Table:
            if blocks["size"][0].as_py() == STATE_KEY:
                return blocks.drop_columns("task")
            release_unused_memory()
            counts, order, is_run_start, payload = _sort_rank_pairs(blocks["block"])
            ranks, flags = results = np.zeros((2, len(order)), np.int64)
            if is_last_round:
                min_doc_ids = np.minimum.reduceat(payload, np.flatnonzero(is_run_start))
                flags[order] = payload > min_doc_ids[np.cumsum(is_run_start) - 1]
            else:
                flags[order] = is_unique = arrays.is_singleton_run(is_run_start) & (
                    payload == 0
                )
                rank_offset = blocks["range"][0].as_py() << _RANK_BITS_IN_RANGE
                ranks[order] = rank_offset + np.cumsum(is_run_start & ~is_unique)
            packed = packing.pack_runs(counts, results)
            return blocks.drop_columns(["block", "task"]).append_column("block", packed)

        return packing.group_round_robin(pairs, "range", self.tasks).applyInArrow(
            sort_range, _BLOCK_SCHEMA
        )

    def spans(self, ranks: DataFrame) -> DataFrame:
        """Convert the last round's results into document spans."""
        length = self.length

        def locate_spans(row: pa.Table, rank_blocks: pa.Table) -> pa.Table:
            return Places.of_row(row).later_spans(
                _group_by_prefix_length(rank_blocks), length
            )

        schema = "doc_id bigint, version bigint, start int, stop int"
        return self._with_answers(self.shards.drop("content"), ranks).applyInArrow(
            locate_spans, schema
        )

    def _with_answers(self, shards: DataFrame, ranks: DataFrame):
        shards, ranks = (df.repartition(self.tasks, "shard") for df in (shards, ranks))
        return shards.groupBy("shard").cogroup(ranks.groupBy("shard"))


def _sort_rank_pairs(blocks: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Return per-block pair counts, the sort order, and run-start flags and payloads in that order."""
    (left, right, payload), counts = packing.unpack(blocks, 3)
    left -= left.min()
    order = arrays.stable_argsort(left, right)
    return counts, order, arrays.is_run_start(left[order], right[order]), payload[order]


def _build_block_table(
    shard_id: int, prefix_len: int, ranges: Sequence[int], blocks: Sequence[bytes]
) -> pa.Table:
    source_columns = {
        "shard": pa.repeat(shard_id, len(blocks)),
        "size": pa.repeat(prefix_len, len(blocks)),
    }
    return pa.table({**source_columns, "range": ranges, "block": blocks})


def _group_by_prefix_length(rank_blocks: pa.Table) -> dict[int, np.ndarray]:
    """Return ranks and flags keyed by prefix length, in the order the shard emitted its pairs."""
    rank_blocks = rank_blocks.sort_by("range")
    lengths = rank_blocks["size"].to_numpy()
    blocks = rank_blocks["block"]
    return {
        length: packing.unpack(blocks.filter(lengths == length), 2)[0]
        for length in {*lengths}
    }
