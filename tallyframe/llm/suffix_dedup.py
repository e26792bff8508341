"""Exact substring deduplication: remove passages that also occur anywhere in an earlier document.

:mod:`.repeat_candidates` filters out text that cannot be duplicated, :mod:`.prefix_doubling` sorts
the remaining suffixes to find the duplicate spans, and this module removes those spans.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_set,
    inline,
    struct,
    transform,
    xxhash64,
)

from tallyframe.functions.columns import column
from tallyframe.llm import arrays, prefix_doubling
from tallyframe.llm.repeat_candidates import find_candidate_passages
from tallyframe.llm.rows import join_lookup, utf8_bytes, with_struct_fields
from tallyframe.llm.tasks import configure_executors, release_unused_memory
from tallyframe.operators.joins import Lookup
from tallyframe.session import shuffle_partition_count
from tallyframe.workspace import release_shuffles, scratch_table

MIN_REPEAT_BYTES = 50

_CHUNK_BYTES = 2**20
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_RESULT_ARROW_TYPE = pa.struct(
    {
        "removed_spans": _SPANS_ARROW_TYPE,
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
)
_RESULT_SCHEMA = "removed_spans array<struct<start: int, stop: int>>, kept_bytes binary, kept_text string"


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = prefix_doubling.SHARD_BYTES,
    range_suffixes: int = prefix_doubling.SUFFIXES_PER_RANGE,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs under a smaller ``key``.

    Keeps every row and adds ``removed_spans`` (maximal byte ranges, with zero-based ``start`` and
    exclusive ``stop``), ``kept_bytes``, and ``kept_text``, which also drops characters split by a
    span boundary. Existing columns with those names are replaced. Substrings are matched against
    the original input and never cross documents. Repeats within one document are not duplicates.

    The key must be an integer. Null text is treated as empty, and long texts are not truncated.
    Rows that share a key are processed independently and not deduplicated against each other. Rows
    with a null key are excluded from matching. Empty input returns an empty result.
    """
    if length < 2:
        raise ValueError("a repeat must have at least two bytes")
    spark = docs.sparkSession
    configure_executors(spark)
    join_keys = {
        "doc_id": column(key).cast("bigint"),
        "version": xxhash64(utf8_bytes(text)),
    }
    texts = (
        docs.select(join_keys["doc_id"], utf8_bytes(text))
        .toDF("doc_id", "content")
        .dropna()
    )

    candidates_by_doc = _collect_per_document(
        find_candidate_passages(texts, length), ["doc_id"], "found"
    )
    with scratch_table(
        candidates_by_doc["doc_id", "found.start", "found.size", "found.likeness"]
    ) as candidate_arrays:
        candidate_lookup = Lookup(candidate_arrays)
    release_shuffles(spark)
    # Co-locate similar passages so that a shard emits their shared rank pairs only once. The extra
    # sort keys avoid skew by spreading a very common passage over as many partitions as needed.
    passages = _extract_passages(candidate_lookup.join(texts, ["doc_id"]))
    sort_keys = ["likeness", "doc_id", "start"]
    sorted_passages = passages.repartitionByRange(
        shuffle_partition_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    spans = prefix_doubling.find_duplicate_spans(
        sorted_passages.drop("likeness"),
        length,
        shard_bytes=shard_bytes,
        range_suffixes=range_suffixes,
    )

    docs_with_spans = join_lookup(
        docs, _collect_per_document(spans, list(join_keys), "removed_spans"), join_keys
    )
    return with_struct_fields(
        docs_with_spans, _remove_spans(utf8_bytes(text), col("removed_spans"))
    )


def _collect_per_document(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Collect each document's distinct rows into an array, bounded in size by its text length."""
    return df.groupBy(*keys).agg(
        collect_set(struct(*df.drop(*keys).columns)).alias(output_col)
    )


def _extract_passages(texts: DataFrame) -> DataFrame:
    def with_content(passage: Column) -> Column:
        content = col("content").substr(passage["start"] + 1, passage["size"])
        return passage.withField("content", content).dropFields("size")

    versioned_texts = texts.withColumn("version", xxhash64("content"))
    passages = transform(arrays_zip("start", "size", "likeness"), with_content)
    return versioned_texts.select("doc_id", "version", inline(passages))


def _remove_spans(content: Column, spans: Column) -> Column:
    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        release_unused_memory()
        for contents, span_lists in batches:
            for rows in arrays.slice_by_size(
                pc.binary_length(contents).to_numpy(), _CHUNK_BYTES
            ):
                pairs = zip(contents[rows].to_pylist(), span_lists[rows].to_pylist())
                yield pa.array(
                    [
                        _remove_spans_from_bytes(value, doc_spans or ())
                        for value, doc_spans in pairs
                    ],
                    _RESULT_ARROW_TYPE,
                )

    return arrow_udf(remove_from_batches, _RESULT_SCHEMA)(content, spans)


def _remove_spans_from_bytes(
    content: bytes, spans: Iterable[dict]
) -> tuple[list[tuple[int, int]], bytes, str]:
    merged_spans, segments, cursor = [], [], 0
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if start > cursor or not merged_spans:
            segments.append(content[cursor:start])
        else:
            start = merged_spans.pop()[0]
        cursor = max(cursor, stop)
        merged_spans.append((start, cursor))
    segments.append(content[cursor:])
    return (
        merged_spans,
        b"".join(segments),
        "".join(segment.decode(errors="ignore") for segment in segments),
    )
