"""Array helpers for the code that runs inside tasks, on one bounded batch at a time."""

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads every input bit upwards.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive runs whose sizes exceed ``limit`` by less than their last item."""
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return (
        slice(*ends)
        for ends in pairwise([*np.flatnonzero(is_run_start(run)), len(sizes)])
    )


def chunk_by_bytes(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Consecutive portions of about ``limit`` bytes, of texts or byte strings without nulls."""
    return (
        values[rows]
        for rows in slice_by_size(pc.binary_length(values).to_numpy(), limit)
    )


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], least_rows: int
) -> Iterator[pa.Table]:
    """Join small batches until they hold ``least_rows``; the last table may hold fewer."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= least_rows:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], name: str, limit: int
) -> Iterator[pa.Table]:
    """Cut and join batches into tables with about ``limit`` bytes in the named column."""
    rest = []
    for batch in batches:
        table = pa.concat_tables([*rest, pa.table(batch)])
        sizes = pc.binary_length(table[name]).to_numpy()
        parts = [table[rows] for rows in slice_by_size(sizes, limit)]
        yield from parts[:-1]
        rest = parts[-1:]
    yield from rest


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets at which they start and the last ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_byte_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """The fixed-width value that starts at each byte; zeros stand in for bytes past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_rows(*words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of unsigned 64-bit columns."""
    state = np.zeros(len(words[0]), np.uint64)
    for word in words:
        state = (state ^ word) * GOLDEN_RATIO_64
        state ^= state >> 32
    return state * GOLDEN_RATIO_64


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in any of the key columns."""
    first = np.zeros(len(keys[0]), bool)
    first[:1] = True
    for key in keys:
        first[1:] |= key[1:] != key[:-1]
    return first


def is_singleton_run(first: np.ndarray) -> np.ndarray:
    """Which rows are a run of their own, given :func:`is_first`."""
    return first & np.append(first[1:], True)[: len(first)]


def stable_argsort(*keys: np.ndarray) -> np.ndarray:
    """The stable order of rows by 64-bit columns, read as unsigned; the first weighs most.

    Sorting numbers is several times as fast as sorting by them. So the keys are read as one long
    number, and each pass sorts a digit of it with the row's place packed into the low bits.
    """
    places = np.arange(len(keys[0]), dtype=np.uint64)
    order = None
    place_bits = len(places).bit_length()
    ends = list(
        accumulate(
            (int(key.max(initial=0)).bit_length() for key in keys[::-1]), initial=0
        )
    )
    for low in range(0, max(ends[-1], 1), 64 - place_bits):
        digit = np.zeros_like(places)
        for key, (start, stop) in zip(keys[::-1], pairwise(ends)):
            if start < low + 64 - place_bits and stop > low:
                bits = key.view(np.uint64)
                digit |= bits << start - low if start >= low else bits >> low - start
        packed = digit if order is None else digit[order]
        packed <<= place_bits
        packed |= places
        packed.sort()
        packed &= 2**place_bits - 1
        order = packed.view(np.int64) if order is None else order[packed.view(np.int64)]
    return order


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
