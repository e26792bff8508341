"""Statistical aggregates that handle constant columns exactly.

When Spark merges partial aggregates, a constant column can get a variance of about 1e-32. That
makes ratios such as skewness and correlation meaningless, so constant input is checked explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    kurtosis,
    signum,
    skewness,
    sqrt,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from tallyframe.functions.columns import ColumnOrName, column


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether the group has multiple distinct values; null if it has no non-null values."""
    return F.min(column(value)) != F.max(column(value))


def population_variance(value: ColumnOrName) -> Column:
    """Return the population variance; null if there are no non-null values."""
    return var_pop(column(value)) * has_multiple_values(value).cast("int")


def sample_variance(value: ColumnOrName) -> Column:
    """Return the unbiased sample variance; null with fewer than two non-null values."""
    return var_samp(column(value)) * has_multiple_values(value).cast("int")


def population_stddev(value: ColumnOrName) -> Column:
    """Return the population standard deviation, the square root of :func:`population_variance`."""
    return sqrt(population_variance(value))


def sample_deviation(value: ColumnOrName) -> Column:
    """Return the sample standard deviation, the square root of :func:`sample_variance`."""
    return sqrt(sample_variance(value))


def population_skewness(value: ColumnOrName) -> Column:
    """Return the population skewness; null for constant values."""
    return when(has_multiple_values(value), skewness(column(value)))


def excess_kurtosis(value: ColumnOrName) -> Column:
    """Return the population excess kurtosis (kurtosis minus 3); null for constant values."""
    return when(has_multiple_values(value), kurtosis(column(value)))


def correlation(col1: ColumnOrName, col2: ColumnOrName) -> Column:
    """Return the Pearson correlation over non-null pairs; null if either column is constant."""
    both_non_null = column(col1).isNotNull() & column(col2).isNotNull()
    x = when(both_non_null, column(col1))
    y = when(both_non_null, column(col2))
    # In ANSI mode, Spark's built-in corr fails the job when either column is constant.
    coefficient = try_divide(
        covar_pop(x, y), population_stddev(x) * population_stddev(y)
    )
    return when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
