"""Discrete quantiles of a column's finite values, computed without interpolation."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when

from tallyframe.functions.columns import column, row_count
from tallyframe.functions.numbers import is_finite
from tallyframe.functions.sort_keys import ascending
from tallyframe.operators.aggregates import aggregate
from tallyframe.operators.subtotals import LEVEL, grouping_sets, line_count
from tallyframe.operators.windows import group_sum, with_window_metrics, running_sum
from tallyframe.workspace import checkpoint

# Merging sketches from many tasks can exhaust the error bound, so build them with extra accuracy.
_SKETCH_ACCURACY_FACTOR = 10


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    *,
    rank_error: float = 0.05,
) -> DataFrame:
    """Return each group's ``value_count`` and a sketch-based quantile for each probability.

    A quantile's rank is off by at most ``rank_error`` times the number of values.
    """
    _validate_probabilities(probabilities)
    if not 0 < rank_error < 1:
        raise ValueError(
            "rank_error must lie between 0 and 1; for none, use exact_quantiles"
        )
    accuracy = ceil(_SKETCH_ACCURACY_FACTOR / rank_error)
    estimates = percentile_approx(
        column(value_col), [float(p) for p in probabilities.values()], accuracy
    )
    quantiles = [estimates[i].alias(label) for i, label in enumerate(probabilities)]
    agg_exprs = [row_count().alias("value_count"), *quantiles]
    return aggregate(df.filter(is_finite(value_col)), keys, agg_exprs)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the smallest value whose cumulative fraction is at least each probability.

    The result has one row per non-empty group and an overall row flagged ``is_total``, each with
    its ``value_count``. Counts per distinct value are accumulated in slices, so unlike Spark's
    ``percentile`` this never buffers all of a group's values together.
    """
    _validate_probabilities(probabilities)
    dimensions = [*keys, value_col]
    counts_df = grouping_sets(
        df.filter(is_finite(value_col)),
        dimensions,
        [dimensions, [value_col]],
        {"_rows": line_count()},
    )
    is_total = col(LEVEL) > 0 if keys else lit(True)
    counts_df = checkpoint(counts_df.withColumn("is_total", is_total))
    group_keys = ["is_total", *keys]
    metrics = {"_at_or_below": running_sum("_rows"), "_all": group_sum("_rows")}
    sort_keys = [ascending(value_col)]
    cumulative_df = with_window_metrics(
        counts_df, group_keys, sort_keys, metrics, largest_group=counts_df.count()
    )

    def quantile_expr(probability: float) -> Column:
        meets_threshold = col("_at_or_below") >= col("_all") * Decimal(str(probability))
        return F.min(when(meets_threshold, column(value_col)))

    quantiles = [quantile_expr(p).alias(label) for label, p in probabilities.items()]
    return aggregate(
        cumulative_df, group_keys, [F.max("_all").alias("value_count"), *quantiles]
    )


def _validate_probabilities(probabilities: Mapping[str, float]) -> None:
    if not probabilities or not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError("give one or more shares between 0 and 1")
