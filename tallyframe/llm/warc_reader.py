"""Read WARC archives, including records segmented across multiple files.

Each step is a separate DataFrame function. Corrupt records never fail the job: they produce a row
with an error reason in the ``fault`` column and a null block or payload.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_join,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    isnull,
    length,
    lit,
    lower,
    min_by,
    nvl,
    size,
    sort_array,
    struct,
    when,
)

from tallyframe.functions.columns import column
from tallyframe.llm import warc_format
from tallyframe.llm.rows import join_lookup, unique_column_name, with_struct_fields
from tallyframe.llm.tasks import configure_executors
from tallyframe.sources.filesystem import escape_glob

ARCHIVE_GLOB = "*.{warc,warc.gz}"
MAX_RECORD_BYTES = 2**30
RECORD_SCHEMA = "file string, headers map<string, string>, block binary, fault string"

_BATCH_BYTES = 4 * 2**20
_ESTIMATED_HEADER_BYTES = 1_000
_RECORD_ARROW_TYPE = pa.struct(
    {
        "file": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "fault": pa.string(),
    }
)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of archives into reassembled records with common headers and ``payload``."""
    return decode_payloads(reassemble_segments(read_records(spark, input_dir))).select(
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Type").alias("record_type"),
        header("WARC-Page-ID").try_cast("bigint").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Refers-To").alias("refers_to_id"),
        "headers",
        "payload",
        "file",
        "fault",
    )


def header(name: str) -> Column:
    """Look up a record header by case-insensitive name."""
    return col("headers")[name.lower()]


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw records as ``RECORD_SCHEMA``. Each task holds one file in memory at a time."""
    configure_executors(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, content in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            for headers, block, error in warc_format.parse_records(content.as_py()):
                rows.append((path.as_py(), headers, block, error))
                buffered_bytes += len(block or b"") + _ESTIMATED_HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, _RECORD_ARROW_TYPE)
                    )
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_ARROW_TYPE))

    reader = spark.read.options(pathGlobFilter=ARCHIVE_GLOB, recursiveFileLookup=True)
    files = reader.load(escape_glob(input_dir), "binaryFile")
    return files.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def reassemble_segments(
    records: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Concatenate segments by origin ID, in segment number order. Only segments are shuffled.

    Duplicate segments are dropped. Errors are reported in ``fault`` as ``missing segment``,
    ``conflicting segments`` (different blocks with the same number), ``wrong length`` (mismatch
    with the total declared by the last segment) or ``too large`` (over the size limit for a single
    value and task). The segments of oversized records remain available from :func:`read_records`.
    """
    records = records.select(*_RECORD_ARROW_TYPE.names)
    origin_id = coalesce(header("WARC-Segment-Origin-ID"), header("WARC-Record-ID"))
    segment_number = header("WARC-Segment-Number").try_cast("int")
    is_segment = (
        origin_id.isNotNull() & (segment_number > 0) & isnull("fault")
    ).eqNullSafe(True)
    declared_length = header("WARC-Segment-Total-Length").try_cast("bigint")
    # Bound the data a task collects per origin ID, regardless of the declared length.
    within_limit = (
        segment_number.cast("bigint") * greatest(length("block"), lit(1))
        <= max_record_bytes
    )
    segment = when(within_limit, struct(segment_number.alias("number"), "block"))
    grouped_segments = (
        records.filter(is_segment)
        .groupBy(origin_id)
        .agg(
            min_by(struct("file", "headers"), segment_number).alias("first"),
            sort_array(collect_set(segment)).alias("parts"),
            F.max(segment_number).alias("last_number"),
            F.max(declared_length).alias("declared"),
            bool_and(within_limit).alias("fits"),
        )
    )
    num_segments = size(array_distinct("parts.number"))
    actual_length = expr(
        "aggregate(parts.block, 0L, (total, block) -> total + length(block))"
    )
    error = (
        when(~col("fits") | (actual_length > max_record_bytes), "too large")
        .when(size("parts") > num_segments, "conflicting segments")
        .when(
            (num_segments < col("last_number")) | isnull("declared"), "missing segment"
        )
        .when(actual_length != col("declared"), "wrong length")
    )
    # array_join only accepts strings; casting between binary and string is lossless.
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    validated = grouped_segments.withColumn("fault", error)
    reassembled = validated.select(
        "first.*", when(isnull("fault"), block).alias("block"), "fault"
    )
    return records.filter(~is_segment).unionByName(reassembled)


def decode_payloads(records: DataFrame) -> DataFrame:
    """Replace ``block`` with ``payload``, the HTTP body with its transfer encoding removed.

    Non-HTTP blocks pass through unchanged, and revisits get a null payload. Messages with badly
    terminated headers or chunks are flagged as ``bad framing``. Content encodings are not decoded.
    """
    configure_executors(records.sparkSession)

    def decode(blocks: pa.Array, http_flags: pa.Array) -> pa.Array:
        rows = zip(blocks.to_pylist(), http_flags.to_pylist())
        payloads = [
            warc_format.extract_http_payload(block) if http else block
            for block, http in rows
        ]
        return pa.array(payloads, pa.binary())

    block = when(~header("WARC-Type").eqNullSafe("revisit"), col("block"))
    is_http = block.isNotNull() & lower(header("Content-Type")).startswith(
        "application/http"
    )
    payload = arrow_udf(decode, "binary")(block, is_http)
    decoded = with_struct_fields(records, struct(payload.alias("payload")))
    is_malformed = block.isNotNull() & isnull("payload")
    error = when(is_malformed, "bad framing").otherwise(col("fault"))
    return decoded.withColumn("fault", error).drop("block")


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` and ``refers_to`` page ID from its original response.

    Revisits whose response is missing or corrupt are flagged as ``unresolved revisit``. The input
    is scanned three times, so persist the columns you need from :func:`read_archives` first.
    """
    response_col = unique_column_name(records, "response")
    referenced_ids = records.select(col("refers_to_id").alias("id")).distinct()
    originals = join_lookup(
        records.filter("fault IS NULL"),
        referenced_ids,
        {"id": col("record_id")},
        "inner",
    )
    response_agg = any_value(struct("page_id", *map(column, inherited_cols))).alias(
        response_col
    )
    responses = originals.groupBy(col("record_id").alias("id")).agg(response_agg)

    is_revisit = col("record_type") == "revisit"
    response = column(response_col)
    updates = {
        name: when(is_revisit, response[name]).otherwise(column(name))
        for name in inherited_cols
    }
    updates["refers_to"] = when(is_revisit, response["page_id"])
    updates["fault"] = nvl(
        "fault", when(is_revisit & response.isNull(), "unresolved revisit")
    )
    joined = join_lookup(records, responses, {"id": col("refers_to_id")})
    return joined.withColumns(updates).drop(response_col)
