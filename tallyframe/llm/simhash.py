"""Near-duplicate document clustering using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, arrow_udf, col, expr, struct, xxhash64
from xxhash import xxh64_intdigest

from tallyframe.functions.columns import ColumnOrName, column, row_count
from tallyframe.llm.components import with_component_ids
from tallyframe.llm.pigeonring import FINGERPRINT_BITS, find_near_duplicate_components
from tallyframe.llm.rows import join_lookup, unique_column_name, utf8_bytes
from tallyframe.llm.tasks import configure_executors, release_unused_memory
from tallyframe.operators.joins import Lookup, SaltedRows, lookup_join
from tallyframe.workspace import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_SUM = 2**16 - 1


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its cluster's minimum key).

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. Text is split on ASCII whitespace and only A-Z is lowercased. A fingerprint
    bit is set if it is set in more than half of the shingles' XXH64 hashes. Text with fewer than
    ``shingle_words`` words forms one shingle. Null or blank text has a fingerprint of zero and is
    clustered like any other.

    The key must be an integer, and text is never truncated. Each input row produces one output
    row, even with a null or duplicate key; ``text_hash`` distinguishes texts with the same key.
    Sharing a key does not link rows. ``component_id`` is null if all keys in a cluster are null,
    whereas ``group`` uniquely identifies every cluster. Other columns are ignored, and empty
    input gives empty output.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    configure_executors(docs.sparkSession)
    hashed_df = docs.select(
        column(key), _text_hash(text), _fingerprint_column(text, shingle_words)
    )
    fingerprints_df = checkpoint(hashed_df.toDF("id", "hash", "node"))
    # Deduplicate fingerprints so each is searched once, however many documents share it.
    distinct_df = checkpoint(
        fingerprints_df.groupBy("node").agg(F.min("id").alias("id"))
    )
    components = find_near_duplicate_components(
        distinct_df.select("node"), max_distance
    )
    clusters_df = with_component_ids(distinct_df, components).drop("id")
    result_df = SaltedRows(fingerprints_df, ["node"]).join(clusters_df)[
        "id", "node", "component_id", "root", "hash"
    ]
    return result_df.toDF(key, "fingerprint", "component_id", "group", "text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_by_simhash` cluster, preserving all columns.

    The row with the smallest key is kept, with nulls sorted last. Ties between rows with the same
    key and text are broken arbitrarily. Only those tied rows are shuffled with their text.
    """
    clusters_df = cluster_by_simhash(
        docs, shingle_words, max_distance, key=key, text=text
    )
    members = clusters_df.groupBy(
        "group", _row_identity(key, col("text_hash")).alias("identity")
    )
    members = checkpoint(members.agg(row_count().alias("rows")))
    canonical_df = members.groupBy("group").agg(F.min("identity"), F.sum("rows"))
    duplicate_clusters_df = canonical_df.toDF("group", "keeper", "size").filter(
        "size > 1"
    )
    duplicates_df = lookup_join(members, duplicate_clusters_df, ["group"]).filter(
        "identity != keeper OR rows > 1"
    )

    keep_col = unique_column_name(docs, "stays")
    lookup = Lookup(
        duplicates_df.select("identity", expr("identity = keeper").alias(keep_col))
    )
    identity = _row_identity(key, _text_hash(text))
    flagged_df = join_lookup(docs, lookup, {"identity": identity})
    unique_df = flagged_df.filter(column(keep_col).isNull()).drop(keep_col)
    if lookup.table.filter(column(keep_col)).isEmpty():
        return unique_df
    any_row = any_value(struct(*map(column, docs.columns))).alias("row")
    return unique_df.union(
        flagged_df.filter(column(keep_col))
        .groupBy(identity)
        .agg(any_row)
        .select("row.*")
    )


def _row_identity(key: str, text_hash: Column) -> Column:
    fields = {
        "is_null": column(key).isNull(),
        "id": column(key),
        "text_hash": text_hash,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _text_hash(text: ColumnOrName) -> Column:
    return xxhash64(utf8_bytes(text))


def _fingerprint_column(text: ColumnOrName, shingle_words: int) -> Column:
    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_unused_memory()
        for texts in batches:
            fingerprints = b"".join(
                _compute_fingerprint(value.as_py(), shingle_words) for value in texts
            )
            yield pa.array(np.frombuffer(fingerprints, np.int64))

    return arrow_udf(fingerprint_batches, "bigint")(utf8_bytes(text))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute a SimHash fingerprint. On bytes, ``lower`` and ``split`` are ASCII-only."""
    words = text.lower().split()
    windows = zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    shingles = map(b" ".join, windows)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_SUM):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_SUM].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
