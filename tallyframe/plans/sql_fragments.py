"""DuckDB SQL fragments shared by the ``*_SQL`` statements of several queries."""


def time_sql(expr: str, pattern: str, fmt: str) -> str:
    """Build SQL that parses ``expr`` with ``strptime`` if it matches ``pattern``, else null."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def month_first_time_sql(expr: str) -> str:
    """Build SQL that parses a timestamp in ``M/d/yyyy H:mm`` format."""
    return time_sql(expr, r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%m/%d/%Y %H:%M")


def iso_time_sql(expr: str) -> str:
    """Build SQL that parses a timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return time_sql(expr, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S")


def dashed_date_sql(expr: str, fmt: str = "%Y-%m-%d") -> str:
    """Build SQL that parses a year-first ``NNNN-NN-NN`` date as a timestamp at midnight."""
    return time_sql(expr, r"\d{4}-\d\d-\d\d", fmt)


def padded_integer_sql(expr: str) -> str:
    """Build SQL that parses a BIGINT, ignoring surrounding ASCII whitespace; null if invalid."""
    return (
        rf"TRY_CAST(regexp_extract({expr}, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)"
    )


def json_object_sql(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a single valid JSON object, else null.

    DuckDB also accepts trailing commas, NaN and infinities, so these are rejected explicitly.
    """
    strings_masked = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\s*\{{')
        AND NOT regexp_matches({strings_masked}, '(?i),\s*[\]}}]|nan|inf') THEN {expr} END"""


def yearly_metrics_sql(relation: str) -> str:
    """Build SQL that computes yearly metrics for a relation of flight records."""
    return f"""
    SELECT report_year, count(*) AS records, avg(flight_count) AS avg_count,
        max(flight_count) AS max_count, count(DISTINCT dest_country_name) AS destinations,
        count(DISTINCT [origin_country_name]) AS origins,
        count(DISTINCT [origin_country_name, dest_country_name]) AS routes,
        count(*) FILTER (origin_country_name = dest_country_name) AS within_country,
        count(*) FILTER (flight_count < 2 AND origin_country_name <> 'Croatia') AS rare_records
    FROM {relation} GROUP BY report_year"""


def overall_totals_sql(relation: str) -> str:
    """Build SQL that computes overall totals for a relation of invoice lines."""
    return f"""
    SELECT count(*) AS records, count(stock_code) AS stock_code_count,
        count(DISTINCT stock_code) AS distinct_stock_codes, count(quantity) AS total_transactions,
        sum(quantity)::BIGINT AS total_purchases,
        sum(DISTINCT quantity)::BIGINT AS distinct_quantity_sum,
        min(quantity) AS min_quantity, max(quantity) AS max_quantity, avg(quantity) AS avg_purchases
    FROM {relation}"""


FIRST_COLOR = "regexp_extract(description, 'BLACK|WHITE|RED|GREEN|BLUE')"
LINE_REVENUE = "quantity * TRY_CAST(unit_price::VARCHAR AS DECIMAL(28, 2))"

DATED_HISTORY = f"""(
    SELECT *, invoice_time::DATE AS day, strftime(invoice_time, '%Y-%m') AS month
    FROM (SELECT *, {month_first_time_sql("invoice_date")} AS invoice_time FROM invoice_lines)
)"""
