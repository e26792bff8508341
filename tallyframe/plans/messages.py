"""Queries that parse and serialize JSON."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from tallyframe.functions.json_text import JsonPath, extract_json_values, to_json_object
from tallyframe.functions.retail import MESSAGE_KEYS
from tallyframe.jobs.messages import load_messages
from tallyframe.plans.sql_fragments import json_object_sql
from tallyframe.sources.tables import read_table, table_path

# JSON paths to a message's invoice line fields and pack sizes.
LINE_PATHS = {name: [key] for key, name in MESSAGE_KEYS.items()}
PACK_SIZE_PATHS = {
    "key_value": ["myJSONKey"],
    "second_value": ["myJSONKey", "myJSONValue", 1],
}

_OBJECTS = f"(SELECT message_id, {json_object_sql('json_string')} AS object FROM json_messages)"


def json_path_values(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Mapping[str, JsonPath] = PACK_SIZE_PATHS,
) -> DataFrame:
    """Extract ``paths`` from each message, by default the pack-size JSON and its second size.

    Anything but a single complete JSON object yields nulls, even if truncated after the value.
    """
    messages = read_table(spark, data_dir, "json_messages")
    extracted = messages.withColumn("found", extract_json_values("json_string", paths))
    return extracted.select("message_id", "found.*")


JSON_PATH_VALUES_SQL = f"""
SELECT message_id, object ->> '$.myJSONKey' AS key_value,
    object ->> '$.myJSONKey.myJSONValue[1]' AS second_value
FROM {_OBJECTS}
"""


def lines_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each line's invoice number and description to JSON, then parse them back.

    Null fields are omitted, so nulls and empty strings remain distinct after the round trip.
    """
    lines = read_table(spark, data_dir, "day_lines")
    serialized = lines.select("line_id", to_json_object(MESSAGE_KEYS).alias("new_json"))
    # The JSON was just generated, so the checks for malformed messages are unnecessary.
    schema = ", ".join(f"{key} string" for key in MESSAGE_KEYS)
    parsed = serialized.withColumn(
        "line", from_json("new_json", schema, {"mode": "FAILFAST"})
    )
    return parsed.select("line_id", "new_json", "line.*").withColumnsRenamed(
        MESSAGE_KEYS
    )


LINES_TO_JSON_SQL = """
SELECT line_id, '{' || concat_ws(',', '"InvoiceNo":' || to_json(invoice_no),
    '"Description":' || to_json(description)) || '}' AS new_json, invoice_no, description
FROM day_lines
"""


def json_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming messages into typed columns and flag malformed ones.

    ``is_valid`` is true only for a single complete JSON object. Malformed messages are not
    partially parsed, since a value in a truncated message may itself be truncated.
    """
    messages = read_table(spark, data_dir, "json_messages")
    parsed = messages.withColumn("line", extract_json_values("json_string", LINE_PATHS))
    return parsed.selectExpr("message_id", "line IS NOT NULL AS is_valid", "line.*")


JSON_TO_RECORDS_SQL = f"""
SELECT message_id, object IS NOT NULL AS is_valid, object ->> '$.InvoiceNo' AS invoice_no,
    object ->> '$.Description' AS description
FROM {_OBJECTS}
"""


def json_messages_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate and load messages, returning each with its status and typed values.

    The status is ``malformed`` if a message isn't a single JSON object, or ``misfit`` if a value's
    type doesn't match the schema. Both are quarantined and have null values. Rerunning with the
    same ``output`` ingests only new messages.
    """
    return load_messages(spark, table_path(data_dir, "json_messages"), output)[
        "messages"
    ]


JSON_MESSAGES_LOAD_SQL = f"""
WITH parts AS (
    SELECT DISTINCT *, object -> '$.myJSONKey.myJSONValue' AS sizes FROM {_OBJECTS}
), judged AS (
    SELECT *, CASE WHEN object IS NULL THEN 'malformed'
        WHEN json_type(object, '$.InvoiceNo') NOT IN ('VARCHAR', 'NULL')
            OR json_type(object, '$.Description') NOT IN ('VARCHAR', 'NULL')
            OR json_type(object, '$.myJSONKey') NOT IN ('OBJECT', 'NULL')
            OR json_type(sizes) NOT IN ('ARRAY', 'NULL')
            OR list_bool_or([json_type(size) <> 'NULL' AND (json_type(size) NOT LIKE '%BIGINT'
                OR TRY_CAST(size AS BIGINT) IS NULL) FOR size IN json_extract(sizes, '$[*]')])
        THEN 'misfit' ELSE 'ok' END AS status
    FROM parts
)
SELECT message_id, status, if(status = 'ok', object ->> '$.InvoiceNo', NULL) AS invoice_no,
    if(status = 'ok', object ->> '$.Description', NULL) AS description,
    if(status = 'ok', sizes, NULL)::BIGINT[] AS pack_sizes
FROM judged
"""
