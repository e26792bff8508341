"""Descriptive statistics, covariance, correlation and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, covar_samp

from tallyframe.functions import statistics
from tallyframe.functions.columns import all_of, column, row_count
from tallyframe.functions.numbers import is_finite
from tallyframe.operators.aggregates import aggregate
from tallyframe.operators.joins import lookup_join

# Relative tolerance for floating-point error: z-scores this close count as equal to the threshold.
_SCORE_TOLERANCE = 1e-12


def moments(df: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, variance, stddev, skewness and kurtosis of finite values in one pass."""
    agg_exprs = [
        row_count().alias("value_count"),
        avg(column(value_col)).alias("mean"),
        statistics.population_variance(value_col).alias("population_variance"),
        statistics.sample_variance(value_col).alias("sample_variance"),
        statistics.population_stddev(value_col).alias("population_deviation"),
        statistics.sample_deviation(value_col).alias("sample_deviation"),
        statistics.population_skewness(value_col).alias("skew"),
        statistics.excess_kurtosis(value_col).alias("excess_kurtosis"),
    ]
    return aggregate(df.filter(is_finite(value_col)), keys, agg_exprs)


def covariance_and_correlation(
    df: DataFrame, x_col: str, y_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute pair count, covariances and correlation over rows where both columns are finite."""
    agg_exprs = [
        row_count().alias("pairs"),
        covar_samp(column(x_col), column(y_col)).alias("sample_covariance"),
        covar_pop(column(x_col), column(y_col)).alias("population_covariance"),
        statistics.correlation(x_col, y_col).alias("correlation"),
    ]
    return aggregate(df.filter(is_finite(x_col) & is_finite(y_col)), keys, agg_exprs)


def find_outliers(
    df: DataFrame, value_col: str, keys: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Return rows more than ``threshold`` sample standard deviations from their group's mean.

    Adds a ``z_score`` column. Rows with a null key or no finite value are ignored. Group statistics
    are aggregated and joined back, because a window would shuffle each group into a single task.
    """
    valid_df = df.filter(
        is_finite(value_col) & all_of(column(key).isNotNull() for key in keys)
    )
    agg_exprs = [
        avg(column(value_col)).alias("_mean"),
        statistics.sample_deviation(value_col).alias("_sd"),
    ]
    group_stats_df = aggregate(valid_df, keys, agg_exprs).filter(col("_sd") > 0)
    z_score = (column(value_col) - col("_mean")) / col("_sd")
    return (
        lookup_join(valid_df, group_stats_df, keys)
        .select(*map(column, df.columns), z_score.alias("z_score"))
        .filter(F.abs("z_score") > threshold * (1 + _SCORE_TOLERANCE))
    )
