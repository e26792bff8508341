"""Load JSON invoice line messages from a source with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tallyframe.functions.json_text import is_json_object, parse_json_struct
from tallyframe.operators.projection import add_columns_with_barrier
from tallyframe.sources.outcomes import OUTCOME, RECORD, REJECTED, has_outcome
from tallyframe.sources.store import open_store
from tallyframe.sources.tables import TABLE_SCHEMAS

MESSAGE_SCHEMA = (
    "InvoiceNo string, Description string, myJSONKey struct<myJSONValue array<bigint>>"
)
# Maps each output column to its field path in the message.
RECORD_FIELDS = {
    "invoice_no": "InvoiceNo",
    "description": "Description",
    "pack_sizes": "myJSONKey.myJSONValue",
}


def load_messages(
    spark: SparkSession, location: str, output: str | None = None
) -> dict[str, DataFrame]:
    """Load new messages from a Parquet table, deduplicated by ``message_id``.

    ``records`` holds those that match the declared schema, ``quarantine`` the rest with their raw
    text and status, and ``messages`` both. Duplicates are combined map-side before the shuffle.
    """
    store = open_store(spark, output, "message-load")
    incoming = spark.read.schema(TABLE_SCHEMAS["json_messages"]).parquet(location)
    new = incoming.dropDuplicates(["message_id"])
    if store.has_commit(0):
        new = new.join(
            store.read_all("messages").select("message_id"), "message_id", "left_anti"
        )
    with store.commit() as commit:
        commit.write("messages", validate_messages(new), partition_by=[OUTCOME])
    stored_messages = store.read_all("messages")
    rejected = stored_messages.filter(has_outcome(REJECTED))
    return {
        "messages": stored_messages.select("message_id", "status", *RECORD_FIELDS),
        "records": stored_messages.filter(has_outcome(RECORD)).select(
            "message_id", *RECORD_FIELDS
        ),
        "quarantine": rejected.select("message_id", "json_string", "status"),
    }


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return each message's ``status``, with typed values if ``ok`` and the raw text otherwise."""
    record = parse_json_struct("json_string", StructType.fromDDL(MESSAGE_SCHEMA))
    is_valid = col("record").isNotNull()
    status = (
        when(is_valid, "ok")
        .when(is_json_object("json_string"), "misfit")
        .otherwise("malformed")
    )
    return add_columns_with_barrier(messages, {"record": record}).select(
        "message_id",
        status.alias("status"),
        *[col(f"record.{path}").alias(name) for name, path in RECORD_FIELDS.items()],
        when(~is_valid, col("json_string")).alias("json_string"),
        when(is_valid, RECORD).otherwise(REJECTED).alias(OUTCOME),
    )
