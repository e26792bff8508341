"""Queries that run the file ingestion jobs on landing tables with one row per raw file line."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs import day_files, flight_files, history_files
from tallyframe.plans.sql_fragments import (
    FIRST_COLOR,
    dashed_date_sql,
    iso_time_sql,
    json_object_sql,
    month_first_time_sql,
    overall_totals_sql,
    yearly_metrics_sql,
)
from tallyframe.sources.flight_json import FLIGHT_COLUMNS
from tallyframe.sources.tables import table_path

_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
_CSV_LINE = "^" + ",".join(['("(?:[^"]|"")*"|[^,"][^,]*|)'] * 8) + "$"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _checked_csv_sql(table: str, time: str, require_valid_time: bool) -> str:
    """Build SQL to parse CSV lines into a ``field`` list, typed values and a reject ``reason``."""
    return rf"""(
    WITH split AS (
        SELECT *, raw_line IN ('', '{_HEADER}') AS skipped,
            regexp_matches(raw_line, '{_CSV_LINE}') AS complete,
            list_transform(
                [{", ".join(f"regexp_extract(raw_line, '{_CSV_LINE}', {n})" for n in range(1, 9))}],
                lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS field
        FROM {table} WHERE ends_with(file_name, '.csv')
    ), typed AS (
        SELECT *, field[1] AS invoice_no, field[2] AS stock_code, field[3] AS description,
            TRY_CAST(regexp_extract(field[4], '^[+-]?\d+$') AS INT) AS quantity,
            {time} AS invoice_time,
            TRY_CAST(regexp_extract(field[6], '^{_NUMBER}$') AS DOUBLE) AS unit_price,
            TRY_CAST(regexp_extract(field[7], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS customer_id,
            field[8] AS country
        FROM split
    )
    SELECT *, CASE
        WHEN skipped THEN NULL
        WHEN NOT complete THEN 'fields'
        WHEN field[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
        WHEN field[5] IS NOT NULL AND invoice_time IS NULL AND {require_valid_time} THEN 'time'
        WHEN field[6] IS NOT NULL AND unit_price IS NULL THEN 'price'
        WHEN field[7] IS NOT NULL AND customer_id IS NULL THEN 'customer' END AS reason,
        NOT skipped AND reason IS NULL AS is_record
    FROM typed)"""


_DAY_LINES = _checked_csv_sql("day_csv_lines", iso_time_sql("field[5]"), True)
_HISTORY_LINES = _checked_csv_sql(
    "history_csv_lines", month_first_time_sql("field[5]"), False
)
_FLIGHT_LINES = rf"""(
    WITH parsed AS (
        SELECT file_name, {json_object_sql("raw_line")} AS object,
            object IS NOT NULL
            AND coalesce(json_type(object, '$.DEST_COUNTRY_NAME'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(object, '$.ORIGIN_COUNTRY_NAME'), 'NULL') IN ('VARCHAR', 'NULL')
            AND ((object ->> '$.count') IS NULL
                OR json_type(object, '$.count') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(object ->> '$.count' AS BIGINT) IS NOT NULL) AS fits
        FROM flight_json_lines
        WHERE ends_with(file_name, '-summary.json') AND regexp_matches(raw_line, '[^\s\v\pZ\x85]')
    )
    SELECT file_name, object,
        if(fits, object ->> '$.DEST_COUNTRY_NAME', NULL) AS dest_country_name,
        if(fits, object ->> '$.ORIGIN_COUNTRY_NAME', NULL) AS origin_country_name,
        if(fits, TRY_CAST(object ->> '$.count' AS BIGINT), NULL) AS flight_count,
        CASE WHEN NOT fits THEN 'malformed' WHEN flight_count IS NULL THEN 'no_count' ELSE 'ok' END
            AS status
    FROM parsed)"""
_YEARLY_RECORDS = rf"""(
    SELECT dest_country_name, origin_country_name, flight_count,
        TRY_CAST(regexp_extract(file_name, '(^|/)(\d{{4}})-summary\.json$', 2) AS INT)
            AS report_year
    FROM {_FLIGHT_LINES} WHERE status = 'ok' AND report_year IS NOT NULL)"""


def flight_files_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute yearly route, country and rare-route metrics from the flight summary files.

    The job also writes the low-count records and the top six records by count.
    """
    input_path = table_path(data_dir, "flight_json_lines")
    return flight_files.report_flights(spark, input_path, output)["yearly_figures"]


FLIGHT_FILES_REPORT_SQL = yearly_metrics_sql(_YEARLY_RECORDS)


def flight_files_load(
    spark: SparkSession, data_dir: str, *, commits: int = 1, output: str | None = None
) -> DataFrame:
    """Load the flight summaries and return each loaded or quarantined line with its status.

    The status is ``ok``, ``no_count`` or ``malformed``; only ``ok`` lines become records. Blank
    lines and partially written file copies are skipped. Rerunning with the same ``output`` ingests
    only new files.
    """
    input_path = table_path(data_dir, "flight_json_lines")
    loaded = flight_files.load_flights(spark, input_path, output, commits=commits)
    return loaded.lines().select("file_name", *FLIGHT_COLUMNS, "status")


FLIGHT_FILES_LOAD_SQL = f"SELECT * EXCLUDE (object) FROM {_FLIGHT_LINES}"


def flight_files_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field in the flight summaries with its inferred type and non-null count.

    Inference scans every JSON object without sampling, so a single source that sends counts as
    strings widens that field's type to ``string``.
    """
    return flight_files.infer_flight_schema(
        spark, table_path(data_dir, "flight_json_lines")
    )


FLIGHT_FILES_INFER_SCHEMA_SQL = rf"""
WITH members AS (
    SELECT member.key AS field_name, CASE
        WHEN member.type = 'NULL' THEN NULL
        WHEN regexp_full_match(member.value::VARCHAR, '-?\d+') THEN 'integer'
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type = 'OBJECT' THEN 'struct'
        ELSE lower(member.type) END AS kind
    FROM {_FLIGHT_LINES}, json_each(object) AS member
)
SELECT field_name, CASE
    WHEN count(DISTINCT kind) = 1 THEN min(kind)
    WHEN bool_and(kind IN ('integer', 'double')) THEN 'double'
    ELSE 'string' END AS field_type, count(kind) AS filled
FROM members GROUP BY field_name
"""


def flight_files_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the summary files to a ``flight_counts`` table for use by the flight queries."""
    input_path = table_path(data_dir, "flight_json_lines")
    return flight_files.build_flight_table(spark, input_path, output)


FLIGHT_FILES_TABLE_SQL = f"SELECT * FROM {_YEARLY_RECORDS}"


def day_files_prepare(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse the daily files into typed records, fill nulls, and add flags and derived columns.

    The job also writes a summary of each column and each record serialized as JSON.
    """
    input_path = table_path(data_dir, "day_csv_lines")
    return day_files.prepare_days(spark, input_path, output)["prepared_lines"]


DAY_FILES_PREPARE_SQL = f"""
SELECT invoice_no, stock_code, invoice_time, customer_id, description,
    pow(quantity * unit_price, 2) + 5 AS real_quantity,
    (stock_code = 'DOT' AND (unit_price > 600 OR contains(description, 'POSTAGE'))) IS TRUE
        AS is_expensive,
    {FIRST_COLOR} AS color, len(string_split(description, ' '))::INT AS word_count
FROM (SELECT * REPLACE (coalesce(description, 'No Value') AS description) FROM {_DAY_LINES})
WHERE is_record AND coalesce(invoice_no, stock_code) IS NOT NULL
"""


def day_files_load(
    spark: SparkSession, data_dir: str, *, commits: int = 1, output: str | None = None
) -> DataFrame:
    """Load the daily files into a typed table, quarantine invalid lines and return valid records.

    Headers and empty lines are skipped anywhere in a file. Reruns with the same ``output`` are
    idempotent because previously loaded files are skipped.
    """
    input_path = table_path(data_dir, "day_csv_lines")
    return day_files.load_days(spark, input_path, output, commits=commits).records()


DAY_FILES_LOAD_SQL = f"""
SELECT file_name, invoice_no, stock_code, description, quantity, invoice_time, unit_price,
    customer_id, country
FROM {_DAY_LINES} WHERE is_record
"""


def day_files_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line in the daily files that fails schema validation, with its first error.

    The ``reason`` is ``fields``, ``quantity``, ``time``, ``price`` or ``customer``. Nothing is
    written, so this can validate a batch before it is loaded.
    """
    return day_files.validate_days(spark, table_path(data_dir, "day_csv_lines"))


DAY_FILES_VALIDATION_SQL = f"""
SELECT line_id, file_name, raw_line, reason FROM {_DAY_LINES} WHERE reason IS NOT NULL
"""


def day_files_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each daily file's column types from its values to detect schema drift.

    A single cancellation makes the invoice number a ``string`` in its file, which is why the load
    jobs use an explicit schema.
    """
    return day_files.infer_day_schemas(spark, table_path(data_dir, "day_csv_lines"))


DAY_FILES_INFER_SCHEMA_SQL = rf"""
WITH cells AS (
    SELECT file_name, unnest(range(1, 9))::INT AS position,
        unnest(string_split('{_HEADER}', ',')) AS column_name, unnest(field) AS cell
    FROM {_DAY_LINES} WHERE complete AND NOT skipped
)
SELECT file_name, position, column_name, count(cell) AS filled, CASE
    WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
    WHEN bool_and(regexp_full_match(cell, '{_NUMBER}')) THEN 'double'
    WHEN filled > 0 AND count({iso_time_sql("cell")}) = filled THEN 'timestamp'
    ELSE 'string' END AS column_type
FROM cells GROUP BY file_name, position, column_name
"""


def day_files_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily files per column and inferred type.

    The result stays small regardless of the number of files, which makes it suited to monitoring.
    """
    return day_files.find_type_drift(spark, table_path(data_dir, "day_csv_lines"))


DAY_FILES_TYPE_DRIFT_SQL = f"""
SELECT position, column_name, column_type, count(*) AS files,
    min(file_name) AS first_file, max(file_name) AS last_file
FROM ({DAY_FILES_INFER_SCHEMA_SQL}) WHERE filled > 0 GROUP BY ALL
"""


def day_files_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the daily files to a ``day_lines`` table for use by the daily invoice queries."""
    return day_files.build_day_table(
        spark, table_path(data_dir, "day_csv_lines"), output
    )


DAY_FILES_TABLE_SQL = f"""
SELECT line_id, ({dashed_date_sql("split_part(file_name, '/', -1)[:10]")})::DATE AS file_day,
    invoice_no, stock_code, description, quantity, invoice_time, unit_price, customer_id, country
FROM {_DAY_LINES} WHERE is_record AND file_day IS NOT NULL
"""


def history_files_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute overall totals from the sales history exports.

    The job also writes per-invoice reports, customer rankings, and the rollup, cube and pivot by
    day and country.
    """
    input_path = table_path(data_dir, "history_csv_lines")
    return history_files.report_history(spark, input_path, output)["totals"]


HISTORY_FILES_REPORT_SQL = overall_totals_sql(
    f"(FROM {_HISTORY_LINES} WHERE is_record)"
)


def history_files_load(
    spark: SparkSession, data_dir: str, *, commits: int = 1, output: str | None = None
) -> DataFrame:
    """Load the history exports with parsed dates and return per-file reconciliation counts.

    Each file's ``records``, ``skipped`` and ``rejected`` sum to its line count. Records with an
    unparseable date are kept and counted as ``undated``. Rerunning with the same ``output`` resumes
    an interrupted load with the remaining files.
    """
    input_path = table_path(data_dir, "history_csv_lines")
    return history_files.load_history(
        spark, input_path, output, commits=commits
    ).ledger()


HISTORY_FILES_LOAD_SQL = f"""
SELECT file_name, count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_record AND invoice_time IS NULL) AS undated,
    coalesce(sum(quantity) FILTER (is_record), 0)::BIGINT AS total_quantity,
    count(*) FILTER (skipped) AS skipped, count(reason) AS rejected
FROM {_HISTORY_LINES} GROUP BY file_name
"""


def history_files_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the history exports to an ``invoice_lines`` table for use by the sales queries."""
    input_path = table_path(data_dir, "history_csv_lines")
    return history_files.build_history_table(spark, input_path, output)


HISTORY_FILES_TABLE_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, field[5] AS invoice_date, unit_price,
    customer_id, country
FROM {_HISTORY_LINES} WHERE is_record
"""
