"""Queries that profile the columns of the sales history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.times import format_year_month
from tallyframe.operators import aggregates, drift, frequencies, profiles
from tallyframe.sources.tables import read_table

WATCHED_COLUMNS = ("stock_code", "quantity")
COMPARED_COLUMNS = (
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "customer_id",
    "country",
)

_TEXTS = ("invoice_no", "stock_code", "description", "invoice_date", "country")
_NUMBERS = ("quantity", "unit_price", "customer_id")


def _per_column_sql(names: Sequence[str], figures: str) -> str:
    """Build a SQL union that selects ``figures`` for each named column, aliased as ``cell``."""
    return " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS column_name, {figures} FROM (SELECT {name} AS cell FROM invoice_lines)"
        for name in names
    )


def history_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales history's declared schema with each column's actual null count."""
    return profiles.describe_schema(read_table(spark, data_dir, "invoice_lines"))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's count, mean, standard deviation, min and max.

    Numeric statistics use only finite values. String columns get their min and max in code point
    order. Unlike the output of ``describe``, the statistics keep their data types.
    """
    return profiles.summarize_columns(read_table(spark, data_dir, "invoice_lines"))


_NUMBER_SUMMARY = """count(*) FILTER (isfinite(cell)) AS filled,
    avg(cell) FILTER (isfinite(cell)) AS mean,
    stddev_samp(cell) FILTER (isfinite(cell)) AS deviation,
    min(cell::DOUBLE) FILTER (isfinite(cell)) AS min_number,
    max(cell::DOUBLE) FILTER (isfinite(cell)) AS max_number"""
COLUMN_SUMMARY_SQL = f"""
{_per_column_sql(_NUMBERS, _NUMBER_SUMMARY)} UNION ALL BY NAME
{_per_column_sql(_TEXTS, "count(cell) AS filled, min(cell) AS min_text, max(cell) AS max_text")}
"""


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's null, blank, padded and distinct values to guide data cleaning.

    A string is blank if it is empty or all spaces, and padded if it is non-blank with leading or
    trailing spaces. All counts are exact.
    """
    return profiles.profile_columns(read_table(spark, data_dir, "invoice_lines"))


COLUMN_QUALITY_PROFILE_SQL = _per_column_sql(
    (*_TEXTS, *_NUMBERS),
    """count(*) AS line_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell::VARCHAR, ' *')) AS blank_count,
    count(*) FILTER (trim(cell::VARCHAR, ' ') NOT IN ('', cell::VARCHAR)) AS padded_count,
    count(DISTINCT cell) AS distinct_count""",
)


def frequent_values_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = WATCHED_COLUMNS,
    above: float = 0.01,
) -> DataFrame:
    """Find frequent-item candidates, including every value whose frequency exceeds ``above``.

    Runs in a single pass, with 100 counters per column at the default 1% threshold, and may return
    false positives. Use :func:`frequent_values_exact` to exclude them.
    """
    history = read_table(spark, data_dir, "invoice_lines")
    return frequencies.frequent_candidates(history, names, above)


def frequent_values_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = WATCHED_COLUMNS,
    above: float = 0.01,
) -> DataFrame:
    """Return exactly the values of the named columns whose frequency exceeds ``above``.

    These are the hot keys that would skew a join or window. ``share`` is relative to all lines,
    including those with a null value.
    """
    return frequencies.frequent_values(
        read_table(spark, data_dir, "invoice_lines"), names, above
    )


FREQUENT_VALUES_EXACT_SQL = f"""
SELECT column_name, value_text, count(*) AS line_count,
    line_count / (SELECT count(*) FROM invoice_lines) AS share
FROM ({_per_column_sql(WATCHED_COLUMNS, "cell::VARCHAR AS value_text")})
WHERE value_text IS NOT NULL GROUP BY column_name, value_text
HAVING 100 * line_count > (SELECT count(*) FROM invoice_lines)
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, non-null stock codes, distinct stock codes and distinct rows.

    ``distinct_lines`` treats null as a value. ``distinct_complete_lines`` excludes rows with any
    null, as SQL's ``COUNT(DISTINCT *)`` does.
    """
    counts = aggregates.count_distinct(
        read_table(spark, data_dir, "invoice_lines"), "stock_code"
    )
    return counts.toDF(
        "line_count",
        "stock_code_count",
        "distinct_stock_codes",
        "distinct_lines",
        "distinct_complete_lines",
    )


DISTINCT_COUNTS_SQL = """
WITH different AS (SELECT DISTINCT * FROM invoice_lines)
SELECT count(*) AS line_count, count(stock_code) AS stock_code_count,
    count(DISTINCT stock_code) AS distinct_stock_codes,
    (SELECT count(*) FROM different) AS distinct_lines,
    (SELECT count(*) FROM different WHERE COLUMNS(*) IS NOT NULL) AS distinct_complete_lines
FROM invoice_lines
"""


def stock_codes_approx(
    spark: SparkSession, data_dir: str, *, relative_deviation: float = 0.05
) -> DataFrame:
    """Estimate the number of distinct stock codes.

    Tasks shuffle only a small sketch. Expect an error of up to three times ``relative_deviation``.
    """
    history = read_table(spark, data_dir, "invoice_lines")
    estimate = aggregates.estimate_distinct(
        history, "stock_code", relative_deviation=relative_deviation
    )
    return estimate.toDF("stock_code_count", "approx_stock_codes")


def country_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the sales history's distinct countries and their line counts into two arrays.

    The arrays are aligned by index. They hold the same information as collecting every line's
    country, but their size doesn't grow with the row count.
    """
    value_counts = aggregates.collect_value_counts(
        read_table(spark, data_dir, "invoice_lines"), "country"
    )
    return value_counts.toDF("countries", "occurrences")


COUNTRY_COLLECTION_SQL = """
SELECT coalesce(list(country ORDER BY country), []) AS countries,
    coalesce(list(line_count ORDER BY country), []) AS occurrences
FROM (SELECT country, count(*) AS line_count FROM invoice_lines GROUP BY country)
WHERE country IS NOT NULL
"""


def delivery_drift_report(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Measure per-column data drift between each month's deliveries and the sales history.

    Run this before appending the deliveries. It reports null rates, counts of unseen values and of
    the lines containing them, and the total variation ``distance``, which ranges from 0 for
    identical distributions to 1 for disjoint ones.
    """
    lines = read_table(spark, data_dir, "day_lines").withColumn(
        "month", format_year_month("file_day")
    )
    return drift.compute_drift(
        lines, read_table(spark, data_dir, "invoice_lines"), "month", columns
    )


DELIVERY_DRIFT_REPORT_SQL = " UNION ALL ".join(f"""(
    WITH new AS (
        SELECT strftime(file_day, '%Y-%m') AS month, {name} AS cell, count(*) AS n
        FROM day_lines GROUP BY ALL
    ), old AS (SELECT {name} AS cell, count(*) AS h FROM invoice_lines GROUP BY ALL),
    cells AS (
        SELECT month, cell, coalesce(sum(n), 0) AS n, coalesce(sum(h), 0) AS h
        FROM (FROM new UNION ALL BY NAME FROM old, (SELECT DISTINCT month FROM new)) GROUP BY ALL
    ), shares AS (
        SELECT *, n / sum(n) OVER months AS p, h / nullif(sum(h) OVER months, 0) AS q
        FROM cells WINDOW months AS (PARTITION BY month)
    )
    SELECT month, '{name}' AS column_name, sum(n)::BIGINT AS line_count,
        sum(p * (cell IS NULL)::INT) AS null_share,
        sum(q * (cell IS NULL)::INT) AS history_null_share,
        count(cell) FILTER (h = 0) AS new_values,
        sum(if(h = 0 AND cell IS NOT NULL, n, 0))::BIGINT AS new_lines,
        sum(abs(p - q)) / 2 AS distance
    FROM shares GROUP BY month)""" for name in COMPARED_COLUMNS)
