"""Range-partition skewed groups into contiguous slices of a sort order.

Salting distributes a large group randomly, so it can't be used when order matters. Slices preserve
order: every row in a slice sorts before every row in the group's next slice. Boundaries come from
a sample, which affects only load balancing, never results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyframe.functions.columns import all_of, column
from tallyframe.functions.sort_keys import (
    SortKey,
    ascending,
    to_sort_columns,
    sorts_after,
)
from tallyframe.operators.projection import add_columns_with_barrier
from tallyframe.session import shuffle_partition_count

SLICE = "_slice"
IS_TIED = "_slice_is_tied"
IS_SLICED = "_group_is_sliced"
TASK = "_task"

_SLICES_PER_TASK = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16
_MAX_SAMPLED_SHARE = 0.05
_SAMPLE_SEED = 1
# Boundaries are serialized as JSON, which Spark constant-folds into one typed literal.
# These formats preserve microsecond precision.
_BOUNDARY_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted, JSON-encoded slice boundaries and the number of tasks they are sized for."""

    places: Sequence[str]
    tasks: int


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], sort_keys: Sequence[SortKey]
) -> SliceBoundaries:
    """Choose slice boundaries for groups that are too large for one task.

    Runs two lightweight jobs over the group and sort keys: a count, and a sample whose size depends
    on the shuffle partition count rather than the table size. Small groups get no boundaries.
    """
    num_rows = df.count()
    num_tasks = shuffle_partition_count(df.sparkSession, num_rows)
    sample_size = min(_SLICES_PER_TASK * num_tasks, _MAX_SLICES) * _SAMPLES_PER_SLICE
    fraction = min(sample_size / max(num_rows, 1), _MAX_SAMPLED_SHARE)
    full_order = _full_order(keys, sort_keys)
    boundary_cols = [column(key.name) for key in full_order]
    sampled_rows = (
        df.select(*boundary_cols)
        .sample(fraction, _SAMPLE_SEED)
        .orderBy(*to_sort_columns(full_order))
        .limit(2 * sample_size)
        .select(
            _group_hash(keys).alias("group"),
            to_json(struct(*boundary_cols), _BOUNDARY_FORMATS).alias("place"),
        )
        .collect()
    )
    boundaries = []
    for _, group in groupby(sampled_rows, key=lambda row: row.group):
        boundaries += [row.place for row in group][
            _SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE
        ]
    return SliceBoundaries(list(dict.fromkeys(boundaries)), num_tasks)


def with_slices(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[SortKey],
    boundaries: SliceBoundaries,
) -> DataFrame:
    """Assign rows to the slices from :func:`find_slice_boundaries`, without a shuffle.

    ``SLICE`` increases with the sort order. Rows equal to a boundary get their own slice, flagged
    by ``IS_TIED``; a frequent value can't be split, but always ends up in such a slice.
    ``IS_SLICED`` indicates whether the row's group has any boundaries.
    """
    full_order = _full_order(keys, sort_keys)
    schema = df.select(*[column(key.name) for key in full_order]).schema
    boundary_array = from_json(
        lit(f"[{','.join(boundaries.places)}]"), ArrayType(schema), _BOUNDARY_FORMATS
    )

    # Binary search for the number of boundaries before the row, using one projection per step.
    index = col("_passed")
    boundary = col("_cut")
    prev_boundary = col("_previous_cut")
    is_after_boundary = boundary.isNotNull() & sorts_after(full_order, boundary)
    df = df.withColumn("_passed", lit(0))
    for power in reversed(range(len(boundaries.places).bit_length())):
        stride = 2**power
        df = df.withColumn("_cut", get(boundary_array, index + (stride - 1)))
        df = df.withColumn(
            "_passed", when(is_after_boundary, index + stride).otherwise(index)
        )

    def matches_boundary(candidate, names):
        return candidate.isNotNull() & all_of(
            column(n).eqNullSafe(candidate[n]) for n in names
        )

    is_tied = matches_boundary(boundary, schema.names)
    neighbours = {
        "_cut": get(boundary_array, index),
        "_previous_cut": get(boundary_array, index - 1),
    }
    slice_cols = {
        SLICE: 2 * index + is_tied.cast("int"),
        IS_TIED: is_tied,
        IS_SLICED: matches_boundary(boundary, keys)
        | matches_boundary(prev_boundary, keys),
    }
    return add_columns_with_barrier(df.withColumns(neighbours), slice_cols).drop(
        "_passed", *neighbours
    )


def repartition_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    boundaries: SliceBoundaries,
    spread_ties: bool,
) -> DataFrame:
    """Repartition by ``TASK``, assigning slices round-robin and unsliced groups by hash.

    With ``spread_ties``, tied slices are salted by input partition ID to keep their parallelism.
    Unlike a random salt, this routes each row to the same partition when a task is retried.
    """
    salt = when(col(IS_TIED) & lit(spread_ties), spark_partition_id()).otherwise(0)
    partition_key = when(col(IS_SLICED), shiftright(SLICE, 1) + salt).otherwise(
        _group_hash(keys)
    )
    assigned_df = sliced_df.withColumn(
        TASK, pmod(partition_key, boundaries.tasks).cast("int")
    )
    return assigned_df.repartitionById(boundaries.tasks, TASK)


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(column, keys)) if keys else lit(0)


def _full_order(keys: Sequence[str], sort_keys: Sequence[SortKey]) -> list[SortKey]:
    return [*map(ascending, keys), *(key for key in sort_keys if key.name not in keys)]
