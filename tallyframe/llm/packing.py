"""Pack rows of integers into binary blocks to reduce shuffle size.

A few integers take 20 bytes or more as a shuffle row, but about five when compressed by byte plane.
A compressed block contains the row count, each column's base value, a bitmap of the nonzero planes,
and then those planes; its length is always odd. Small blocks store their rows uncompressed, with
vectorized encoding and decoding, so the time per row is bounded however small the blocks are.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod

from tallyframe.llm import arrays

_MIN_ROWS_TO_COMPRESS = 100


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Pack equal-length columns into one block. An ascending first column compresses best."""
    return pack_runs(np.array([len(columns[0])]), columns)[0].as_py()


def pack_by_target(
    targets: np.ndarray, columns: Sequence[np.ndarray]
) -> dict[str, pa.Array]:
    """Pack rows into one ``block`` per ``target``. The rows must be sorted by target."""
    starts = np.flatnonzero(arrays.is_run_start(targets))
    blocks = pack_runs(np.diff(starts, append=len(targets)), columns)
    return {"target": pa.array(targets[starts], pa.int64()), "block": blocks}


def pack_runs(counts: np.ndarray, columns: Sequence[np.ndarray]) -> pa.Array:
    """Pack each run of consecutive rows into a block, with run lengths given by ``counts``."""
    table = np.asarray(columns, np.int64)
    is_compressed = counts >= _MIN_ROWS_TO_COMPRESS
    raw_rows = np.ascontiguousarray(table.T[~is_compressed.repeat(counts)]).ravel()
    offsets = np.append(0, np.cumsum(counts[~is_compressed])).astype(np.int32) * (
        8 * len(table)
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw_rows)]
    raw = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    runs = zip(counts[is_compressed], np.cumsum(counts)[is_compressed])
    compressed = pa.array(
        [_compress(table[:, stop - n : stop]) for n, stop in runs], pa.binary()
    )
    return pa.concat_arrays([raw, compressed]).take(
        is_compressed.argsort(kind="stable").argsort()
    )


def unpack(blocks: pa.ChunkedArray, num_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack blocks, returning their concatenated columns and the row count of each block."""
    blocks = blocks.combine_chunks()
    sizes = pc.binary_length(blocks).to_numpy().astype(np.int64)
    is_compressed = sizes % 2 == 1
    counts = sizes // (8 * num_columns)
    compressed = blocks.filter(is_compressed).to_pylist()
    counts[is_compressed] = [
        np.frombuffer(block, np.int64, 1)[0] for block in compressed
    ]
    table = np.zeros((num_columns, counts.sum()), np.int64)
    raw, _ = arrays.get_bytes_and_offsets(blocks.filter(~is_compressed))
    table.T[~is_compressed.repeat(counts)] = raw.view(np.int64).reshape(-1, num_columns)
    for block, count, stop in zip(
        compressed, counts[is_compressed], np.cumsum(counts)[is_compressed]
    ):
        _decompress_into(table[:, stop - count : stop], block)
    return table, counts


def group_round_robin(
    blocks: DataFrame, target_col: str, num_tasks: int
) -> GroupedData:
    """Group blocks by integer target, partitioning round-robin to avoid hash partitioning skew."""
    assigned = blocks.withColumn("task", pmod(target_col, lit(num_tasks)).cast("int"))
    return assigned.repartitionById(num_tasks, "task").groupBy("task", target_col)


def _compress(table: np.ndarray) -> bytes:
    bases = np.array([table[0, 0], *table[1:].min(axis=1)])
    table = table - bases[:, None]
    table[0, 1:] = np.diff(table[0])
    is_nonzero = np.bitwise_or.reduce(table, axis=1).view(np.uint8) > 0
    stream = zstandard.ZstdCompressor(1).compressobj(
        int(is_nonzero.sum()) * table.shape[1]
    )
    parts = [
        np.append(table.shape[1], bases).tobytes(),
        np.packbits(is_nonzero).tobytes(),
    ]
    for plane_idx in np.flatnonzero(is_nonzero):
        plane = table.view(np.uint8)[plane_idx // 8, plane_idx % 8 :: 8].copy()
        parts += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    block = b"".join(parts) + stream.flush()
    return block if len(block) % 2 else block + b"\0"


def _decompress_into(zeroed_out: np.ndarray, block: bytes) -> None:
    num_columns, num_rows = zeroed_out.shape
    header = np.frombuffer(block, np.int64, 1 + num_columns)
    plane_indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(block, np.uint8, num_columns, header.nbytes))
    )
    planes = np.frombuffer(
        zstandard.decompress(block[header.nbytes + num_columns :]), np.uint8
    )
    for plane_idx, plane in zip(
        plane_indices, planes.reshape(len(plane_indices), num_rows)
    ):
        zeroed_out[plane_idx // 8].view(np.uint8)[plane_idx % 8 :: 8] = plane
    np.cumsum(zeroed_out[0], out=zeroed_out[0])
    zeroed_out += header[1:, None]
