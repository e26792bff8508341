"""Frequent itemset mining and association rules.

Enumerating a basket's pairs and triples is quadratic and cubic in its size, and MLlib's FP-growth
cannot limit the itemset size. Instead, baskets are hash-partitioned into blocks, where each item is
stored as a bitmap over the baskets. A globally frequent itemset must reach its share of the support
threshold in at least one block, so candidates are generated per block and then counted exactly
across all blocks (the Partition algorithm of Savasere, Omiecinski and Navathe, 1995).
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tallyframe.functions.columns import column
from tallyframe.models import kernels
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.joins import Lookup, lookup_join
from tallyframe.operators.nulls import drop_missing
from tallyframe.operators.rowsets import distinct_rows, union_by_name
from tallyframe.session import shuffle_partition_count
from tallyframe.workspace import checkpoint

ROWS_PER_BLOCK = 1_000_000
SETS_PER_BROADCAST = 1_000_000

# Below this per-block threshold, most candidates would be false positives caused by chance.
_LEAST_BLOCK_THRESHOLD = 8


def frequent_itemsets(
    df: DataFrame,
    basket: str,
    item: str,
    *,
    min_support: float = 0.005,
    min_baskets: int = 5,
    max_size: int = 3,
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` items that meet both thresholds, with exact counts.

    Returns one row per itemset: its sorted ``items``, ``set_size``, the number of ``baskets``
    containing it, and its ``support`` as a fraction of all baskets. Rows with a missing basket or
    item are ignored.
    """
    line_items = drop_missing(
        df.select(column(basket).alias("basket"), column(item).alias("item"))
    )
    num_baskets = distinct_rows(line_items, ["basket"]).count()
    threshold = max(min_baskets, ceil(Fraction(str(min_support)) * num_baskets), 1)

    # An item's row count bounds its basket count, so most items can be pruned before the shuffle.
    candidate_items = Lookup(
        count_rows(line_items, ["item"], "lines").filter(col("lines") >= threshold)
    )
    num_rows = candidate_items.table.agg(
        zeroifnull(F.sum(least("lines", lit(num_baskets))))
    ).first()[0]
    parallelism = min(
        shuffle_partition_count(df.sparkSession, num_rows),
        threshold // _LEAST_BLOCK_THRESHOLD,
    )
    num_blocks = max(ceil(num_rows / ROWS_PER_BLOCK), parallelism, 1)
    item_type = line_items.schema["item"].dataType.simpleString()
    basket_items = candidate_items.join(line_items, ["item"], "left_semi").distinct()
    basket_items = basket_items.withColumn(
        "block", pmod(xxhash64("basket"), num_blocks).cast("int")
    )
    bitmap_schema = f"block int, item {item_type}, baskets bigint, bitmap binary"
    bitmaps = checkpoint(
        _group_by_block(basket_items, num_blocks).applyInArrow(
            kernels.pack_bitmaps, bitmap_schema
        )
    )
    by_block = _group_by_block(bitmaps, num_blocks)

    def filter_frequent(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(*counts.columns[:-1]).agg(
            F.sum("baskets").alias("baskets")
        )
        return checkpoint(totals.filter(col("baskets") >= threshold))

    extend = partial(kernels.extend_sets, least_baskets=ceil(threshold / num_blocks))
    levels = [filter_frequent(bitmaps.selectExpr("item AS item_1", "baskets"))]
    for size in range(2, max_size + 1):
        itemset_schema = ", ".join(f"item_{i} {item_type}" for i in range(1, size + 1))
        extended = _apply_kernel_per_block(
            by_block, levels[-1].drop("baskets"), extend, itemset_schema
        )
        candidates = checkpoint(_prune_candidates(extended.distinct(), levels[-1]))
        count_schema = f"{itemset_schema}, baskets bigint"
        levels.append(
            filter_frequent(
                _apply_kernel_per_block(
                    by_block, candidates, kernels.count_sets, count_schema
                )
            )
        )

    return union_by_name(
        level.select(
            array(*level.columns[:-1]).alias("items"),
            lit(size).alias("set_size"),
            "baskets",
            (col("baskets") / max(num_baskets, 1)).alias("support"),
        )
        for size, level in enumerate(levels, start=1)
    )


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Derive association rules ``given`` -> ``then`` from the output of :func:`frequent_itemsets`.

    ``confidence`` is the fraction of baskets containing the antecedent ``given`` that also contain
    the consequent ``then``. ``lift`` is the confidence divided by the consequent's support.
    """
    rules = (
        itemsets.filter(col("set_size") > 1)
        .select("items", "baskets", explode("items").alias("then"))
        .withColumn("given", array_remove("items", col("then")))
    )
    antecedents = itemsets.select(
        col("items").alias("given"), col("baskets").alias("chances")
    )
    singletons = itemsets.filter(col("set_size") == 1)
    consequents = singletons.select(col("items")[0].alias("then"), "support")
    confidence = col("baskets") / col("chances")
    strong_rules = lookup_join(rules, antecedents, ["given"]).filter(
        confidence >= min_confidence
    )
    return lookup_join(strong_rules, consequents, ["then"]).select(
        "given",
        "then",
        "baskets",
        confidence.alias("confidence"),
        (confidence / col("support")).alias("lift"),
    )


def _prune_candidates(candidates: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Drop candidates that have an infrequent subset (Apriori pruning).

    The subset without the last item is frequent by construction, so it is not checked.
    """
    item_cols = candidates.columns
    frequent_subsets = Lookup(
        previous_level.select(array(*item_cols[:-1]).alias("subset"))
    )
    for excluded_col in item_cols[:-1]:
        subset = array(*[name for name in item_cols if name != excluded_col])
        candidates = frequent_subsets.join(
            candidates.withColumn("subset", subset), ["subset"], "left_semi"
        )
    return candidates.select(*item_cols)


def _group_by_block(df: DataFrame, blocks: int) -> GroupedData:
    """Group by block, assigning blocks to partitions round-robin.

    Spark would otherwise size partitions by bytes rather than by compute cost.
    """
    num_partitions = min(blocks, shuffle_partition_count(df.sparkSession))
    return df.repartitionById(num_partitions, "block").groupBy("block")


def _apply_kernel_per_block(
    bitmaps: GroupedData,
    itemsets: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each block against all itemsets, broadcasting them one batch at a time."""
    num_batches = max(ceil(itemsets.count() / SETS_PER_BROADCAST), 1)

    def process_batch(batch_id: int) -> DataFrame:
        batch = itemsets.filter(
            pmod(xxhash64(*itemsets.columns), num_batches) == batch_id
        )
        broadcast = itemsets.sparkSession.sparkContext.broadcast(batch.toArrow())
        result = checkpoint(
            bitmaps.applyInArrow(lambda block: kernel(block, broadcast.value), schema)
        )
        broadcast.destroy()
        return result

    return union_by_name(map(process_batch, range(num_batches)))
