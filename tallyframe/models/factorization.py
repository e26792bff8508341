"""Alternating least squares (ALS) for implicit feedback (Hu, Koren and Volinsky, 2008).

MLlib processes all purchases of an ID in a single task. To handle skewed IDs such as best sellers,
this implementation computes each ID's normal equations as partial sums over its purchases and then
merges them. The model is the same regardless of how the purchases are partitioned.

Purchases are range-partitioned by user and packed into bounded-size blocks once, and are not
shuffled again. Each iteration shuffles at most one row per ID and block in each direction: factors
to the blocks that need them, and partial equations back.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, explode, expr, lit, xxhash64

from tallyframe.models import kernels
from tallyframe.operators.layout import cached, with_partition_id
from tallyframe.operators.sampling import DEFAULT_SEED
from tallyframe.session import bounded_partition_count
from tallyframe.workspace import checkpoint

PURCHASES_PER_BLOCK = 3_000_000

_BLOCKS = (
    "block int, user_ids array<bigint>, user_counts binary, item_ids array<bigint>, "
    "item_counts binary, user_places binary, item_places binary"
)
_PIECES = "id bigint, block int, features array<double>, sums array<double>, partners array<double>"
_FACTORS = "id bigint, features array<double>, blocks array<int>"


def factorize(
    purchases: DataFrame,
    rank: int,
    *,
    sweeps: int = 8,
    penalty: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Run ``sweeps`` ALS iterations and return user and item factors as ``id`` and ``features``.

    ``purchases`` must hold distinct, materialized (``user``, ``item``) pairs. ``penalty`` is the L2
    regularization strength, scaled by each ID's purchase count.
    """
    num_blocks = bounded_partition_count(
        purchases.sparkSession, purchases.count(), PURCHASES_PER_BLOCK
    )
    partitioned = purchases.select("user", "item").repartitionByRange(
        num_blocks, "user", "item"
    )
    packed = with_partition_id(partitioned, "block").mapInArrow(
        kernels.pack_purchases, _BLOCKS
    )
    # Unlike a checkpoint, a cache preserves partitioning, so iterations don't reshuffle the blocks.
    with cached(checkpoint(packed).repartitionById(num_blocks, "block")) as blocks:
        users, items = (
            _initialize_factors(blocks, side, rank, seed) for side in ("user", "item")
        )
        for _ in range(sweeps):
            items = _solve_factors(
                blocks,
                num_blocks,
                "item",
                users,
                _compute_gram_matrix(users, rank),
                penalty,
            )
            users = _solve_factors(
                blocks,
                num_blocks,
                "user",
                items,
                _compute_gram_matrix(items, rank),
                penalty,
            )
    return users.drop("blocks"), items.drop("blocks")


def _initialize_factors(
    blocks: DataFrame, side: str, rank: int, seed: int
) -> DataFrame:
    """Return each user or item ``id`` with random ``features`` and the ``blocks`` containing it."""
    random_values = [xxhash64(lit(seed), "id", lit(i)) / 2.0**63 for i in range(rank)]
    initial_features = array(
        *[value * (3 / rank) ** 0.5 for value in random_values]
    ).alias("features")
    ids_by_block = blocks.select("block", explode(f"{side}_ids").alias("id"))
    return checkpoint(
        ids_by_block.groupBy("id").agg(
            initial_features, collect_list("block").alias("blocks")
        )
    )


def _solve_factors(
    blocks: DataFrame,
    num_blocks: int,
    side: str,
    partners: DataFrame,
    gram: np.ndarray,
    penalty: float,
) -> DataFrame:
    """Solve for one side's factors, holding the other side's factors (``partners``) fixed."""

    def accumulate_block(block: pa.Table, factors: pa.Table) -> pa.Table:
        return kernels.accumulate_normal_equations(
            block, factors, gram, penalty, is_range=side == "user"
        )

    side_exprs = [f"{side}_{name} AS {name}" for name in ("ids", "counts", "places")]
    purchases = blocks.selectExpr("block", *side_exprs).groupBy("block")
    fixed_factors = partners.select(explode("blocks").alias("block"), "id", "features")
    cogrouped = purchases.cogroup(
        fixed_factors.repartitionById(num_blocks, "block").groupBy("block")
    )
    partials = cogrouped.applyInArrow(accumulate_block, _PIECES).repartition(
        num_blocks, "id"
    )
    solve = partial(kernels.solve_equations, gram=gram, penalty=penalty)
    return checkpoint(
        partials.sortWithinPartitions("id", "block").mapInArrow(solve, _FACTORS)
    )


def _compute_gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each factor vector's outer product with itself."""
    rows = factors.selectExpr("features", "posexplode(features)").groupBy("pos")
    sums = rows.agg(*[expr(f"sum(col * features[{i}])") for i in range(rank)])
    return np.array(sorted(sums.collect()))[:, 1:]
