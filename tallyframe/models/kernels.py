"""Vectorized kernels that run on executors, one bounded-size block of rows at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMSETS_PER_CHUNK = 512
_PRODUCTS_PER_CHUNK = 256
_IDS_PER_CHUNK = 4096
_PURCHASES_PER_CHUNK = 32_768


def pack_bitmaps(key: tuple, block: pa.Table) -> pa.Table:
    """Return one row per ``item`` in a block, with its basket count and a bitmap of its baskets."""
    items = block["item"].combine_chunks().dictionary_encode()
    basket_indices = (
        block["basket"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    words, bits = np.divmod(basket_indices, 64)
    bitmaps = np.zeros((len(items.dictionary), words.max() + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (items.indices.to_numpy(), words), 1 << bits.astype(np.uint64)
    )
    columns = {
        "block": pa.repeat(key[0], len(bitmaps)),
        "item": items.dictionary,
        "baskets": np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64),
        "bitmap": [bitmap.tobytes() for bitmap in bitmaps],
    }
    return pa.table(columns)


def count_sets(block: pa.Table, sets: pa.Table) -> pa.Table:
    """Count the block's ``baskets`` containing each itemset. ``sets`` has one column per item."""
    counts = np.zeros(sets.num_rows, np.int64)
    for rows, _, intersections in _intersect_bitmaps(
        block["item"], _decode_bitmaps(block), sets
    ):
        counts[rows] = np.bitwise_count(intersections).sum(axis=1)
    return sets.append_column("baskets", pa.array(counts)).filter(counts > 0)


def extend_sets(block: pa.Table, sets: pa.Table, least_baskets: int) -> pa.Table:
    """Generate candidates by extending each itemset with each item that sorts after its last item.

    Only candidates found in at least ``least_baskets`` of the block's baskets are returned.
    """
    block = block.sort_by("item")
    bitmaps = _decode_bitmaps(block)
    prefix_rows, new_item_indices = [], []
    for rows, item_indices, intersections in _intersect_bitmaps(
        block["item"], bitmaps, sets
    ):
        for row, start, prefix_bitmap in zip(
            rows, item_indices[:, -1] + 1, intersections
        ):
            counts = np.bitwise_count(bitmaps[start:] & prefix_bitmap).sum(
                axis=1, dtype=np.uint32
            )
            frequent_indices = start + np.flatnonzero(counts >= least_baskets)
            prefix_rows += [row] * len(frequent_indices)
            new_item_indices += frequent_indices.tolist()
    new_items = block["item"].take(pa.array(new_item_indices, pa.int64()))
    prefixes = sets.take(pa.array(prefix_rows, pa.int64()))
    return prefixes.append_column(f"item_{sets.num_columns + 1}", new_items)


def pack_purchases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a ``block`` of user-item pairs into one row, with three CSR-style arrays per side.

    ``ids`` holds the sorted IDs and ``counts`` the number of pairs for each. ``places`` holds each
    pair's index into the other side's ``ids``, grouped by ID.
    """
    if not (batches := list(batches)):
        return
    pairs = pa.Table.from_batches(batches)
    packed = {"block": pa.repeat(pairs["block"][0], 1)}
    indices = {}
    for side in ("user", "item"):
        ids, indices[side] = np.unique(pairs[side].to_numpy(), return_inverse=True)
        packed[f"{side}_ids"] = _lists(ids[None].astype(np.int64))
        packed[f"{side}_counts"] = [
            np.bincount(indices[side]).astype(np.int32).tobytes()
        ]
    for side, other_side in [("user", "item"), ("item", "user")]:
        other_indices = np.sort(indices[side] * len(pairs) + indices[other_side]) % len(
            pairs
        )
        packed[f"{side}_places"] = [other_indices.astype(np.int32).tobytes()]
    yield pa.record_batch(packed)


def accumulate_normal_equations(
    block: pa.Table,
    partners: pa.Table,
    gram: np.ndarray,
    penalty: float,
    is_range: bool,
) -> pa.Table:
    """Compute a block's contribution to each ID's normal equations, in its most compact form.

    If the block covers a contiguous ID range (``is_range``), every ID but the first and last has
    all its purchases here and is solved directly into ``features``. Other IDs get partial ``sums``
    or, if smaller, the other side's raw factors in ``partners``. The two unused lists are empty.
    """
    ids = block["ids"][0].values.to_numpy()
    rank = len(gram)
    counts, other_indices = (
        np.frombuffer(block[n][0].as_py(), np.int32) for n in ("counts", "places")
    )
    factors = _to_matrix(partners.sort_by("id")["features"].combine_chunks())
    is_complete = np.zeros(len(ids), bool)
    is_complete[1:-1] = is_range
    emit_raw = ~is_complete & (counts * rank < (rank + 1) * (rank + 2) // 2)
    emit_sums = ~is_complete & ~emit_raw
    offsets, partials = _group_offsets(counts), []
    chunk_ids = np.arange(len(ids)) // _IDS_PER_CHUNK + offsets // _PURCHASES_PER_CHUNK
    splits = np.flatnonzero(np.diff(chunk_ids)) + 1
    for chunk, indices in zip(
        np.split(np.arange(len(ids)), splits), np.split(other_indices, offsets[splits])
    ):
        raw_mask = np.repeat(emit_raw[chunk], counts[chunk])
        sums = _build_normal_equations(
            factors[indices[~raw_mask]], counts[chunk] * ~emit_raw[chunk]
        )
        columns = {
            "id": ids[chunk],
            "block": pa.repeat(block["block"][0], len(sums)),
            "features": _lists(
                _solve_normal_equations(sums[is_complete[chunk]], gram, penalty),
                is_complete[chunk],
            ),
            "sums": _lists(sums[emit_sums[chunk]], emit_sums[chunk]),
            "partners": _lists(
                factors[indices[raw_mask]], counts[chunk] * emit_raw[chunk]
            ),
        }
        partials.append(pa.record_batch(columns))
    return pa.Table.from_batches(partials)


def solve_equations(
    batches: Iterator[pa.RecordBatch], gram: np.ndarray, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Merge and solve the partial equations, yielding ``features`` and ``blocks`` per ``id``.

    The input is the output of :func:`accumulate_normal_equations`, sorted by ID.
    """
    for partials in _align_batches_by_id(batches):
        ids, offsets, counts = np.unique(
            partials["id"], return_index=True, return_counts=True
        )
        totals = _build_normal_equations(
            *_flatten_groups(partials["partners"], offsets, len(gram))
        )
        sums, sum_counts = _flatten_groups(partials["sums"], offsets, totals.shape[1])
        totals[sum_counts > 0] += np.add.reduceat(sums, _group_offsets(sum_counts))
        solved_factors, solved_counts = _flatten_groups(
            partials["features"], offsets, len(gram)
        )
        factors = np.empty((len(ids), len(gram)))
        factors[solved_counts > 0] = solved_factors
        factors[solved_counts == 0] = _solve_normal_equations(
            totals[solved_counts == 0], gram, penalty
        )
        blocks = _lists(partials["block"].to_numpy()[:, None], counts)
        yield pa.record_batch(
            {"id": ids, "features": _lists(factors), "blocks": blocks}
        )


def update_top_k(
    customers: pd.DataFrame,
    product_ids: np.ndarray,
    product_factors: np.ndarray,
    k: int,
) -> pd.DataFrame:
    """Merge the highest-scoring products not yet ``bought`` into each customer's top-k ``picks``.

    Products must be sorted by descending factor norm. A score is at most the product of the two
    norms, so a customer is ``settled`` once no remaining product can exceed their k-th best score.
    """
    factors = np.stack(customers["features"]).astype(np.float64)
    top_ids = np.stack(customers["picks"])
    top_scores = np.stack(customers["scores"])
    purchase_rows = np.repeat(np.arange(len(customers)), customers["bought"].map(len))
    purchase_cols = pd.Index(product_ids).get_indexer(
        np.concatenate(customers["bought"].to_list())
    )
    norms = np.linalg.norm(factors, axis=1)
    is_final = np.zeros(len(customers), bool)
    for start in range(0, len(product_ids), _PRODUCTS_PER_CHUNK):
        chunk = slice(start, start + _PRODUCTS_PER_CHUNK)
        rows = np.flatnonzero(~is_final)
        if not rows.size:
            break
        new_scores = factors[rows] @ product_factors[chunk].T
        in_chunk = (
            ~is_final[purchase_rows]
            & (purchase_cols >= chunk.start)
            & (purchase_cols < chunk.stop)
        )
        new_scores[
            np.searchsorted(rows, purchase_rows[in_chunk]),
            purchase_cols[in_chunk] - start,
        ] = -np.inf
        candidate_scores = np.hstack([top_scores[rows], new_scores])
        candidate_ids = np.hstack(
            [top_ids[rows], np.broadcast_to(product_ids[chunk], new_scores.shape)]
        )
        top_indices = np.argpartition(-candidate_scores, k - 1, axis=1)[:, :k]
        top_scores[rows] = np.take_along_axis(candidate_scores, top_indices, axis=1)
        top_ids[rows] = np.take_along_axis(candidate_ids, top_indices, axis=1)
        upper_bound = norms[rows] * np.linalg.norm(product_factors[chunk][-1])
        is_final[rows] = top_scores[rows].min(axis=1) >= upper_bound
    updated = customers.assign(
        picks=list(top_ids), scores=list(top_scores), settled=is_final
    )
    return updated.drop(columns="bought")


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _lists(matrix: np.ndarray, counts: np.ndarray | None = None) -> pa.Array:
    """Convert a matrix to a list array: one flat list per row, or per group of ``counts`` rows."""
    ends = np.arange(1, len(matrix) + 1) if counts is None else np.cumsum(counts)
    return pa.ListArray.from_arrays(
        np.append(0, ends) * matrix.shape[1], matrix.ravel()
    )


def _flatten_groups(
    lists: pa.ChunkedArray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list values as a matrix with ``width`` columns, and each group's row count."""
    lengths = np.add.reduceat(pc.list_value_length(lists).to_numpy(), offsets)
    return pc.list_flatten(lists).to_numpy().reshape(-1, width), lengths // width


def _group_offsets(counts: np.ndarray) -> np.ndarray:
    return (np.cumsum(counts) - counts)[counts > 0]


def _align_batches_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``id`` so that no ID spans multiple batches."""
    remainder = []
    for batch in batches:
        rows = pa.Table.from_batches([*remainder, batch])
        if last_id_offset := pc.index(rows["id"], rows["id"][-1]).as_py():
            yield rows[:last_id_offset]
        remainder = rows[last_id_offset:].to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder)


def _build_normal_equations(factors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the outer products of ``[factors, 1]`` over each group of ``counts`` rows.

    Each result is a packed upper triangle holding the purchase count, the sum of the factors and
    the sum of their outer products.
    """
    augmented = np.ones((factors.shape[1] + 1, len(factors)))
    offsets = _group_offsets(counts)
    augmented[:-1] = factors.T
    pairs = zip(*np.triu_indices(len(augmented)))
    nonempty_sums = np.column_stack(
        [np.add.reduceat(augmented[i] * augmented[j], offsets) for i, j in pairs]
    )
    sums = np.zeros((len(counts), nonempty_sums.shape[1]))
    sums[counts > 0] = nonempty_sums
    return sums


def _solve_normal_equations(
    totals: np.ndarray, gram: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve for the factors of each fully aggregated row from :func:`_build_normal_equations`.

    ``gram`` covers all pairs, purchased or not; a purchase has confidence 2 and preference 1.
    """
    rank = len(gram)
    sums, (rows, columns) = np.empty(
        (len(totals), rank + 1, rank + 1)
    ), np.triu_indices(rank + 1)
    sums[:, rows, columns] = sums[:, columns, rows] = totals
    lhs = gram + sums[:, :rank, :rank] + penalty * sums[:, rank:, rank:] * np.eye(rank)
    return np.linalg.solve(lhs, 2 * sums[:, :rank, rank:])[:, :, 0]


def _decode_bitmaps(block: pa.Table) -> np.ndarray:
    buffer = b"".join(block["bitmap"].to_pylist())
    return np.frombuffer(buffer, np.uint64).reshape(block.num_rows, -1)


def _intersect_bitmaps(
    items: pa.ChunkedArray, bitmaps: np.ndarray, sets: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of itemset row indices, item indices and intersected basket bitmaps.

    Itemsets containing an item that is not in ``items`` are skipped.
    """
    index_cols = [
        pc.index_in(item_col, items).fill_null(-1).to_numpy()
        for item_col in sets.columns
    ]
    item_indices = np.column_stack(index_cols)
    matched_rows = np.flatnonzero((item_indices >= 0).all(axis=1))
    for start in range(0, len(matched_rows), _ITEMSETS_PER_CHUNK):
        rows = matched_rows[start : start + _ITEMSETS_PER_CHUNK]
        yield rows, item_indices[rows], np.bitwise_and.reduce(
            bitmaps[item_indices[rows]], axis=1
        )
