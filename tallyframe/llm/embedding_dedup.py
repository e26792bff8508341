"""Near-duplicate clustering by embedding cosine similarity, using one HNSW graph per shard.

Identical vectors are deduplicated, and the distinct ones are hash-partitioned into evenly sized,
bounded shards, regardless of how they cluster. Each shard's graph is built once and persisted.
Each task then takes a pair of shards and queries each graph with the other shard's vectors, so
every vector queries every shard. Tasks aggregate link counts and emit one row per linked vector
rather than all pairs in a cluster.
"""

import logging
import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tallyframe.functions.columns import column, row_count
from tallyframe.llm.components import connected_components, with_component_ids
from tallyframe.llm.shard_search import SEARCH_RESULT_SCHEMA, ShardSearch, Shard
from tallyframe.llm.tasks import configure_executors
from tallyframe.operators.joins import lookup_join
from tallyframe.session import shuffle_partition_count
from tallyframe.workspace import checkpoint, scratch_table

SIMILARITY_THRESHOLD = 0.9
RECALL_TARGET = 0.95
INITIAL_BEAM_WIDTH = 16
VALUES_PER_SHARD = 2**22
MIN_SHARDS = 3

logger = logging.getLogger(__name__)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    recall_target: float = RECALL_TARGET,
    initial_beam_width: int = INITIAL_BEAM_WIDTH,
    shard_values: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Cluster near-duplicate embeddings and flag which rows to keep.

    Returns each row's ``key``, ``n_links``, ``component_id`` (the smallest key in its connected
    component) and ``kept``.

    Two rows are linked if the search finds the pair and their double-precision cosine similarity
    is at least ``threshold``. Each search widens its beam until its measured recall reaches
    ``recall_target``. Pairs are searched in both directions, so the actual miss rate is much lower
    than the target implies. The lowest measured recall is returned as ``audited_recall``. There is
    no limit on the number of links per vector.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked, and neither are vectors of different lengths. Each input row produces one output row
    and counts as a separate vector, even if its key is null or duplicated. Sharing a key does not
    link rows. A row is ``kept`` if its key equals its ``component_id`` under null-safe equality.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or not 0 <= recall_target <= 1 or initial_beam_width < 1:
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and a beam needs a width"
        )
    configure_executors(embeddings.sparkSession)
    vector_col = column(vector)
    is_finite = forall(vector_col, lambda value: F.abs(value.cast("double")) < math.inf)
    is_valid = is_finite & exists(vector_col, lambda value: value != 0)
    digest_parts = [
        xxhash64(lit(part), vector_col).alias(part) for part in ("high", "low")
    ]
    hashed = embeddings.select(
        column(key), when(is_valid, struct(*digest_parts)), vector_col
    )
    hashed = hashed.toDF("id", "digest", "vector")
    deduplicated = hashed.dropna(subset="digest").groupBy("digest")
    deduplicated = deduplicated.agg(F.min("id"), row_count(), any_value("vector"))
    with_node_ids = deduplicated.select("*", monotonically_increasing_id())

    with scratch_table(
        with_node_ids.toDF("digest", "id", "copies", "vector", "node")
    ) as nodes:
        total_values = nodes.agg(F.sum(size("vector"))).first()[0] or 0
        num_shards = max(math.ceil(total_values / shard_values), MIN_SHARDS)
        with scratch_table(_build_graphs(nodes, num_shards)) as index:
            search = ShardSearch(threshold, initial_beam_width, recall_target)
            search_results = checkpoint(_search_graphs(index, num_shards, search))
        max_beam, recall = search_results.agg(F.max("beam"), F.min("recall")).first()
        logger.info(
            "searched %d shards with beams up to %s; recall %s",
            num_shards,
            max_beam,
            recall,
        )
        links = search_results.filter("links > 0")
        link_counts = nodes.drop("vector").join(
            links.groupBy("node").sum("links"), "node", "left"
        )
        clusters = with_component_ids(
            link_counts, connected_components(links.select("node", "root"))
        )
        n_links = col("copies") - 1 + coalesce("sum(links)", lit(0))
        clusters = clusters.select("digest", n_links.alias("n_links"), "component_id")
        labeled = lookup_join(
            hashed.drop("vector"), clusters.filter("n_links > 0"), ["digest"], "left"
        )

    component_id = coalesce("component_id", "id")
    return labeled.select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _build_graphs(nodes: DataFrame, num_shards: int) -> DataFrame:
    """Build the index: each vector with its ``shard``, random sort key ``place`` and ``links``."""
    shard = pmod("digest.high", lit(num_shards)).cast("int").alias("shard")
    dimensions = size("vector").alias("dimensions")
    sort_key = col("digest.low").alias("place")
    sharded = nodes.select(shard, dimensions, sort_key, "node", "copies", "vector")

    def build_shard_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        return table.append_column("links", Shard.of(table).links())

    schema = sharded.withColumn("links", array(lit(0))).schema.toNullable()
    partitioned = sharded.repartitionById(num_shards, "shard")
    return partitioned.groupBy("shard", "dimensions").applyInArrow(
        build_shard_graph, schema
    )


def _search_graphs(index: DataFrame, num_shards: int, search: ShardSearch) -> DataFrame:
    """Search each shard pair, returning its linked vectors, their ``links`` counts and recall."""

    def search_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
        if table["shard"][0] == table["partner"][0]:
            return search.within(table)
        return search.between(
            table, pc.sum(pc.less(table["shard"], table["partner"])).as_py()
        )

    paired = index.withColumn("partner", explode(sequence(lit(0), lit(num_shards - 1))))
    low = least("shard", "partner")
    high = greatest("shard", "partner").cast("bigint")
    num_tasks = min(
        num_shards * (num_shards + 1) // 2,
        max(shuffle_partition_count(index.sparkSession), num_shards),
    )
    tile_id = shiftright(high * (high + 1), 1) + low
    paired = paired.withColumns(
        {"tile": tile_id, "task": (tile_id % num_tasks).cast("int")}
    )
    tiles = paired.repartitionById(num_tasks, "task").groupBy(
        "task", "tile", "dimensions"
    )
    return tiles.applyInArrow(search_tile, SEARCH_RESULT_SCHEMA)
