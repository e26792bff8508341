"""Mix sources to target weights by allocating a token budget over a hierarchy of groups.

Only aggregates are shuffled. Each leaf group is assigned a number of full epochs and a cutoff in
the seeded order of one more, partial epoch, so each document can be sampled within its partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    create_map,
    desc,
    element_at,
    expr,
    floor,
    forall,
    inline,
    lag,
    least,
    lit,
    regexp_count,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyframe.functions.columns import ColumnOrName, column, row_count
from tallyframe.llm.rows import (
    WORD_PATTERN,
    join_lookup,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from tallyframe.operators.joins import lookup_join
from tallyframe.workspace import checkpoint

SEED = 42


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a grouping value and the group's weight among its siblings.

    The weight may depend on the values of this level and of those above it.
    """

    value: ColumnOrName
    weight: Column

    @classmethod
    def weighted(
        cls,
        value: ColumnOrName,
        weights: Mapping[str, float],
        default_weight: float = 1.0,
    ) -> "Level":
        """Create a level from a weight mapping; unlisted values and nulls get ``default_weight``."""
        if min([default_weight, *weights.values()]) < 0:
            raise ValueError("weights can't be negative")
        weight_map = create_map(*map(lit, chain(*weights.items()))).cast(
            "map<string, double>"
        )
        return cls(
            value,
            coalesce(weight_map[column(value).cast("string")], lit(default_weight)),
        )


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words in a text, as a proxy for its token count before tokenization."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[Level],
    *,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    tokens: ColumnOrName | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = SEED,
) -> DataFrame:
    """Sample a mixture, returning a document once per ``epoch`` (0-based) in which it is sampled.

    :func:`allocate_quotas` divides the token ``budget``, which defaults to ``budget_share`` of all
    tokens. Each epoch lists a leaf's documents in a different seeded order, returned as
    ``epoch_order``. The leaf contributes the prefix of that sequence whose token count is closest
    to its quota, with ties going to the longer prefix. ``tokens`` defaults to the word count of
    the full ``text``. The result is independent of partitioning, and raising a quota only adds rows.

    Null is treated as an ordinary value in the levels and ``identity``. Rows with a null or
    non-positive token count, such as empty texts, are never sampled. Rows with the same identity
    tie in every order and are included or excluded together. Existing ``epoch`` and
    ``epoch_order`` columns are replaced, and empty input produces an empty result.
    """
    if not levels or min(budget or 0, budget_share, max_epochs) < 0:
        raise ValueError(
            "a mixture needs a level, and neither budget nor epochs can be negative"
        )
    token_count = (word_count() if tokens is None else column(tokens)).cast("bigint")
    has_tokens = (
        text_or_empty("text").rlike(WORD_PATTERN) if tokens is None else token_count > 0
    )
    path = array(*[column(level.value).cast("string") for level in levels])
    weights = array(*[level.weight.cast("double") for level in levels])
    row_hash = xxhash64(*map(column, identity))

    def sort_key(epoch: Column, doc_hash: Column) -> Column:
        return xxhash64(lit(seed), epoch.cast("int"), doc_hash)

    projected = docs.filter(has_tokens).select(path, weights, row_hash, token_count)
    doc_stats = checkpoint(projected.toDF("path", "weights", "hash", "tokens"))
    aggs = F.max("weights"), F.sum("tokens"), row_count()
    leaves = checkpoint(
        doc_stats.groupBy("path").agg(*aggs).toDF("path", "weights", "supply", "rows")
    )
    if budget is None:
        budget = int(budget_share * (leaves.agg(F.sum("supply")).first()[0] or 0))
    plans = allocate_quotas(leaves, budget, max_epochs).selectExpr(
        "path",
        "int(quota div supply) AS epochs",
        "quota % supply AS rest",
        "ceil(sqrt(rows)) AS buckets",
    )
    doc_plans = lookup_join(doc_stats, plans, ["path"])
    cutoffs = _find_cutoffs(
        doc_plans.withColumn("place", sort_key(col("epochs"), col("hash")))
    )

    plan_col = unique_column_name(docs, "plan")
    inclusive_cutoff = expr("IF(2 * rest >= tokens, place, place - 1)").alias("place")
    plan_lookup = cutoffs.select(
        "path", struct("epochs", inclusive_cutoff).alias(plan_col)
    )
    joined = join_lookup(docs.filter(has_tokens), plan_lookup, {"path": path}, "inner")
    joined = with_struct_fields(
        joined, struct(column(plan_col).withField("hash", row_hash).alias(plan_col))
    )
    full_epochs, cutoff, doc_hash = (
        column(plan_col)[field] for field in ("epochs", "place", "hash")
    )
    samples = transform(
        array_repeat(
            doc_hash,
            full_epochs + (sort_key(full_epochs, doc_hash) <= cutoff).cast("int"),
        ),
        lambda x, epoch: struct(
            epoch.alias("epoch"), sort_key(epoch, x).alias("epoch_order")
        ),
    )
    passthrough_columns = joined.drop(plan_col, "epoch", "epoch_order").columns
    return joined.select(*map(column, passthrough_columns), inline(samples))


def allocate_quotas(
    leaves: DataFrame, budget: int, max_epochs: float = 1.0
) -> DataFrame:
    """Add a token ``quota`` column to leaves with ``path``, ``weights`` and ``supply`` columns.

    Each node splits its quota among its children by weight. A child that can't fill its share
    within ``max_epochs`` is capped at its capacity, and the shortfall is redistributed to its
    siblings. Only what they can't cover is redistributed to an ancestor's siblings. Quotas are
    integers that sum to the budget, unless it exceeds the total capacity. A subtree whose weight
    is not positive gets a quota of zero.
    """
    has_positive_weights = forall("weights", lambda weight: weight > 0)
    capacity = when(has_positive_weights, floor(col("supply") * max_epochs)).otherwise(
        0
    )
    eligible = leaves.withColumn("capacity", capacity).filter("capacity > 0")
    depth = leaves.agg(F.max(size("path"))).first()[0] or 1
    quotas = None
    for level in range(1, depth + 1):
        nodes = eligible.groupBy(F.slice("path", 1, level).alias("path")).agg(
            F.max(element_at("weights", level)).alias("weight"),
            F.sum("capacity").alias("capacity"),
        )
        nodes = nodes.withColumn("parent", F.slice("path", 1, level - 1))
        if quotas is None:
            quotas = _allocate_sibling_quotas(
                nodes.withColumn("shared", lit(budget).cast("bigint"))
            )
        else:
            quotas = _allocate_sibling_quotas(
                nodes.join(quotas.toDF("parent", "shared"), "parent")
            )
    return leaves.join(quotas, "path", "left").fillna({"quota": 0})


def _allocate_sibling_quotas(nodes: DataFrame) -> DataFrame:
    """Allocate quotas by water-filling; nodes with the least capacity per weight saturate first."""
    siblings = Window.partitionBy("parent")
    capacity_per_weight = col("capacity") / col("weight")
    asc_window = siblings.orderBy(capacity_per_weight, "path")
    prefix_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = siblings.orderBy(capacity_per_weight.desc(), desc("path"))
    suffix_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    capacity = col("capacity")
    weight = col("weight")
    is_capped = col("is_short")

    available = col("shared") - F.sum(capacity).over(prefix_window) + capacity
    nodes = nodes.withColumn(
        "is_short", capacity <= available * weight / F.sum(weight).over(suffix_window)
    )
    nodes = nodes.withColumn(
        "reached", F.sum(when(~is_capped, weight)).over(prefix_window)
    )
    remaining = col("shared") - F.sum(when(is_capped, capacity).otherwise(0)).over(
        siblings
    )
    # Round the running total rather than each share so that the shares sum exactly.
    running_total = F.round(
        remaining * (col("reached") / F.max("reached").over(siblings))
    ).cast("bigint")
    share = col("mark") - coalesce(lag("mark").over(asc_window), lit(0))
    quota = when(is_capped, capacity).otherwise(least(share, capacity))
    return nodes.withColumn("mark", running_total).select("path", quota.alias("quota"))


def _find_cutoffs(df: DataFrame) -> DataFrame:
    """Find each leaf's first sort key (``place``) where the running token total exceeds ``rest``.

    The keys are range-partitioned into sqrt(n) buckets for a leaf of n rows. Bucket totals identify
    the bucket containing the cutoff. Only that one is sorted, so a huge leaf can't overload a task.
    """
    fraction = (shiftright("place", 11) + 2**52) / 2**53
    df = df.withColumn("bucket", floor(fraction * col("buckets")))
    cutoff_buckets = _find_first_over_budget(df, "bucket").drop("epochs", "tokens")
    return _find_first_over_budget(
        lookup_join(df.drop("rest"), cutoff_buckets, ["path", "bucket"]), "place"
    )


def _find_first_over_budget(df: DataFrame, order_col: str) -> DataFrame:
    totals = df.groupBy("path", "epochs", "rest", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    remaining = totals.withColumn("rest", col("rest") - prior_tokens)
    return remaining.filter("rest >= 0 AND rest < tokens")
