"""Test the array helpers and block packing with boundary and random values."""

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import arrays, packing

INT64_LIMITS = np.iinfo(np.int64)


@pytest.mark.parametrize("counts", [[], [0], [1], [5_000], [3, 100, 0, 99, 2_000, 1]])
def test_packing_round_trips_for_any_block_size(counts):
    counts = np.array(counts, np.int64)
    rng = np.random.default_rng(1)
    columns = rng.integers(
        INT64_LIMITS.min, INT64_LIMITS.max, (4, counts.sum()), endpoint=True
    )
    columns[1], columns[2] = -7, columns[2] % 300
    actual, actual_counts = packing.unpack(
        pa.chunked_array([packing.pack_runs(counts, columns)]), 4
    )
    assert np.array_equal(actual, columns) and np.array_equal(actual_counts, counts)


def test_sequential_and_constant_columns_compress_well():
    assert (
        len(packing.pack([np.arange(10**12, 10**12 + 50_000), np.full(50_000, -1)]))
        < 100
    )
    assert packing.unpack(pa.chunked_array([[packing.pack([np.ones(500)])]]), 1)[
        0
    ].all()


def test_stable_argsort_handles_full_64_bit_keys():
    rng = np.random.default_rng(2)
    wide = rng.choice(rng.integers(2**64, size=50, dtype=np.uint64), 3_000)
    narrow = rng.integers(3, size=3_000)
    assert np.array_equal(
        arrays.stable_argsort(narrow, wide), np.lexsort([wide, narrow])
    )
    assert np.array_equal(
        arrays.stable_argsort(wide, 0 * narrow, narrow), np.lexsort([narrow, wide])
    )


def test_rebatching_preserves_row_count_and_respects_target_size():
    batches = [
        pa.record_batch({"text": ["x" * 10] * num_rows}) for num_rows in (1, 2, 25, 3)
    ]
    tables = arrays.rebatch_by_bytes(batches, "text", 100)
    assert [table.num_rows for table in tables] == [10, 10, 10, 1]
