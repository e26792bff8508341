"""Write web pages as WARC archives, deduplicating identical payloads."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    length,
    lit,
    lpad,
    make_valid_utf8,
    monotonically_increasing_id,
    sha1,
    struct,
    translate,
)

from tallyframe.functions.columns import column, bind_once, row_count
from tallyframe.llm import arrays, warc_format
from tallyframe.llm.rows import utf8_bytes, with_struct_fields
from tallyframe.llm.tasks import configure_executors
from tallyframe.operators.joins import Lookup
from tallyframe.operators.rowsets import union_by_name
from tallyframe.sources.filesystem import FileSystem
from tallyframe.workspace import checkpoint

SEGMENT_BYTES = 8 * 2**10
CHUNK_BYTES = 4 * 2**10
FILE_BYTES = 64 * 2**20

_BATCH_BYTES = 2**20
_GZIP_LEVEL = 4
# The Base32 alphabets used by Spark and RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            conv(hex_digest.substr(start, 10), 16, 32) for start in range(1, 41, 10)
        ]
        return translate(
            concat(*[lpad(group, 8, "0") for group in groups]), *_BASE32_DIGITS
        )

    return bind_once(sha1(payload), hex_to_base32)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
    date: datetime | None = None,
) -> None:
    """Write pages to ``*.warc.gz`` files in a new ``output_dir``, one gzip member per record.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the largest integer
    ``key`` becomes the response and the others become revisits. Null keys sort lowest, and ties
    (including duplicate rows) produce exactly one response. Responses are chunked HTTP messages.
    Those over ``segment_bytes`` are split into continuation records, which may span files, so
    record and file sizes stay bounded regardless of page length.

    A null html is written as an empty payload, and a null key or url omits that header. Other
    columns are ignored, and empty input produces an archive with no records. Only duplicated
    payloads are shuffled, once per task.
    """
    if min(segment_bytes, chunk_bytes) < 1 or file_bytes < segment_bytes:
        raise ValueError(
            "segments and chunks need a positive size, and a file must hold a segment"
        )
    configure_executors(pages.sparkSession)
    timestamp = f"{(date or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    normalized = pages.select(
        column(key).cast("bigint"), make_valid_utf8(column(url)), utf8_bytes(html)
    )
    captures = _build_captures(
        normalized.toDF("page_id", "url", "payload"), least_revisit_bytes
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["payload"]).fill_null(0).to_numpy()
            for row_slice in arrays.slice_by_size(sizes, _BATCH_BYTES):
                members = [
                    _gzip_without_last_byte(record)
                    for capture in batch[row_slice].to_pylist()
                    for record in _iter_warc_records(
                        capture, output_dir, timestamp, segment_bytes, chunk_bytes
                    )
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    # Spark's text writer preserves raw bytes and commits files safely on any storage backend.
    lines = captures.mapInArrow(serialize, "member binary").select(
        col("member").cast("string")
    )
    writer = lines.write.option("maxRecordsPerFile", file_bytes // segment_bytes)
    writer.text(output_dir, compression="none", lineSep="\0")
    fs = FileSystem(pages.sparkSession)
    for name in fs.names_in(output_dir):
        if name.endswith(".txt"):
            fs.rename(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _build_captures(pages: DataFrame, least_revisit_bytes: int) -> DataFrame:
    """Return a row per page with a unique ``name``. Revisits have a ``digest`` but no payload."""
    pages = with_struct_fields(
        pages, struct(payload_digest(col("payload")).alias("digest"))
    )
    eligible = pages.filter(length("payload") >= least_revisit_bytes).drop("payload")
    indexed = checkpoint(eligible.withColumn("row", monotonically_increasing_id()))
    canonical_page = F.max(struct("page_id", "url", "row")).alias("leader")
    digest_groups = indexed.groupBy("digest").agg(
        canonical_page, row_count().alias("copies")
    )
    duplicates = Lookup(digest_groups.filter("copies > 1").drop("copies"))

    standalone = duplicates.join(pages, ["digest"], "left_anti")
    standalone = standalone.withColumn(
        "name", concat(lit("page "), monotonically_increasing_id())
    )
    if duplicates.table.isEmpty():
        return standalone
    revisits = duplicates.join(indexed, ["digest"]).filter("row != leader.row")
    originals = duplicates.join(pages, ["digest"]).dropDuplicates(["digest"])
    parts = [
        standalone,
        revisits.selectExpr(
            "page_id", "url", "digest", "concat('revisit ', row) AS name"
        ),
        originals.selectExpr(
            "leader.page_id", "leader.url", "digest", "payload", "digest AS name"
        ),
    ]
    return union_by_name(parts)


def _iter_warc_records(
    capture: dict, output_dir: str, timestamp: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    def build_record_id(name: str, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{output_dir} {timestamp} {name} {segment_number}').urn}>"

    def build_headers(record_type: str, segment_number: int = 1) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(capture["name"], segment_number),
            "WARC-Date": timestamp,
            "WARC-Target-URI": capture["url"],
        }

    page_headers = {
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{capture['digest']}",
        "Content-Type": warc_format.RESPONSE_TYPE,
    }
    if capture["payload"] is None:
        page_headers["WARC-Profile"] = warc_format.IDENTICAL_PAYLOAD_PROFILE
        page_headers["WARC-Refers-To"] = build_record_id(capture["digest"])
        yield warc_format.format_record(
            build_headers("revisit") | page_headers, warc_format.HTTP_HEAD
        )
        return

    block = warc_format.build_chunked_response(capture["payload"], chunk_bytes)
    page_headers["WARC-Segment-Number"] = 1 if len(block) > segment_bytes else None
    response_headers = build_headers("response") | page_headers
    yield warc_format.format_record(response_headers, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        stop = start + segment_bytes
        segment_headers = {
            "WARC-Segment-Origin-ID": response_headers["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if stop >= len(block) else None,
        }
        yield warc_format.format_record(
            build_headers("continuation", number) | segment_headers, block[start:stop]
        )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer's line separator restores.

    That byte is the high byte of the uncompressed size. If it is nonzero, an empty gzip member is
    appended first.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
