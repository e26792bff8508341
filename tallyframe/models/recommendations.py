"""Product recommendations using collaborative filtering.

:mod:`.factorization` learns a latent factor vector for each customer and product; their dot product
is the score. MLlib would score every customer against every product. Here, products are scanned by
descending vector norm, and scoring stops early for a customer once no remaining product can enter
their top k. This gives the same top products without scoring the long tail.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
)

from tallyframe.functions.columns import column
from tallyframe.functions.sort_keys import ascending, descending
from tallyframe.models import kernels
from tallyframe.models.factorization import factorize
from tallyframe.operators.joins import Lookup
from tallyframe.operators.nulls import drop_missing
from tallyframe.operators.rowsets import distinct_rows, union_by_name
from tallyframe.operators.sampling import DEFAULT_SEED
from tallyframe.operators.windows import with_window_metrics, row_number
from tallyframe.session import run_concurrently
from tallyframe.workspace import checkpoint

PRODUCTS_PER_BROADCAST = 200_000


def recommend(
    purchases: DataFrame,
    customer_col: str,
    product_col: str,
    count: int = 10,
    *,
    factors: int = 12,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, with ``position`` and ``score``.

    Purchases are treated as binary feedback, so repeat purchases add no weight. A customer gets
    fewer recommendations only if too few unpurchased products remain.
    """
    spark = purchases.sparkSession
    pairs = checkpoint(
        drop_missing(distinct_rows(purchases, [customer_col, product_col]))
    )
    if pairs.isEmpty():
        return pairs.withColumns({"position": lit(0), "score": lit(0.0)})
    index_specs = [(customer_col, "_user"), (product_col, "_item")]
    customers, products = run_concurrently(
        spark, lambda spec: _build_index_lookup(pairs, *spec), index_specs
    )
    indexed = products.join(customers.join(pairs, [customer_col]), [product_col])
    interactions = checkpoint(indexed.select("_user", "_item").toDF("user", "item"))

    top_k = recommend_top_k(
        *factorize(interactions, factors, seed=seed), interactions, count
    )
    top_k = top_k.withColumnsRenamed({"user": "_user", "item": "_item"})
    recommendations = products.join(customers.join(top_k, ["_user"]), ["_item"])
    return recommendations.select(
        column(customer_col), column(product_col), "position", "score"
    )


def recommend_top_k(
    user_factors: DataFrame, item_factors: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return the exact top ``count`` items per user by score, excluding pairs in ``purchases``.

    The factor DataFrames have ``id`` and ``features`` columns. Items are broadcast in bounded-size
    batches, and each batch is scored only for users whose top k is not yet final.
    """
    if count < 1:
        raise ValueError("ask for at least one product")
    squared_norm = aggregate("features", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    with_norms = item_factors.withColumn("length", squared_norm)
    item_count = item_factors.count()
    sort_keys = [descending("length"), ascending("id")]
    metrics = {"position": row_number()}
    items = checkpoint(
        with_window_metrics(
            with_norms, [], sort_keys, metrics, largest_group=item_count
        )
    )
    pending_users = user_factors.select(
        col("id").alias("user"),
        "features",
        array_repeat(lit(0).cast("bigint"), count).alias("picks"),
        array_repeat(lit(float("-inf")), count).alias("scores"),
        lit(False).alias("settled"),
    )
    finalized = []
    for start in range(1, item_count + 1, PRODUCTS_PER_BROADCAST):
        item_batch = items.where(
            col("position").between(start, start + PRODUCTS_PER_BROADCAST - 1)
        )
        updated = _score_item_batch(pending_users, item_batch, purchases, count)
        finalized.append(updated.where("settled"))
        pending_users = updated.where("NOT settled")
        if pending_users.isEmpty():
            break

    ranked_items = sort_array(arrays_zip("scores", "picks"), asc=False)
    return (
        union_by_name([*finalized, pending_users])
        .select("user", posexplode(ranked_items))
        .selectExpr(
            "user", "col.picks AS item", "pos + 1 AS position", "col.scores AS score"
        )
        .where(col("score") > float("-inf"))
    )


def _build_index_lookup(pairs: DataFrame, name: str, number: str) -> Lookup:
    """Map the sorted distinct values of column ``name`` to row numbers in column ``number``."""
    values = checkpoint(distinct_rows(pairs, [name]))
    metrics = {number: row_number()}
    return Lookup(
        with_window_metrics(
            values, [], [ascending(name)], metrics, largest_group=values.count()
        )
    )


def _score_item_batch(
    users: DataFrame, item_batch: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Score one batch of items and update each user's top k."""
    table = (
        item_batch.select("position", "id", "features").toArrow().sort_by("position")
    )
    arrays = table["id"].to_numpy(), np.stack(table["features"].to_numpy()).astype(
        np.float64
    )
    broadcast = users.sparkSession.sparkContext.broadcast(arrays)

    def score_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            kernels.update_top_k(batch, *broadcast.value, count) for batch in batches
        )

    # The item batch size bounds both this broadcast and the length of each user's purchase list.
    item_ids = F.broadcast(item_batch.select(col("id").alias("item")))
    purchases_by_user = purchases.join(item_ids, "item", "left_semi").groupBy("user")
    with_purchases = users.join(
        purchases_by_user.agg(collect_list("item").alias("bought")), "user", "left"
    )
    with_purchases = with_purchases.withColumn("bought", coalesce("bought", array()))
    updated = checkpoint(
        with_purchases.mapInPandas(score_partition, users.schema.toNullable())
    )
    broadcast.destroy()
    return updated
