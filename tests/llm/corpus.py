"""Synthetic test documents and naive reference implementations of the operators."""

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyframe.sources.tables import table_path
from tests.support import make_df, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic edge cases: null, blank, very short, non-ASCII, repetitive and whitespace-free texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÄÖÜ İstanbul ß 中文字符 😀😀 no\N{NO-BREAK SPACE}break \x1c\x85 zero\x00byte",
    "it's  12345 <|endoftext|>\n\n  trailing  ",
    "la " * 400,
    "x" * 5_000,
]

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = "_row _key _lane _lanes row id node root content version plan stays hash tokens key a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text with ten words per sentence and five sentences per line."""
    rng = random.Random(seed)
    letters = "abcdeghimnorstuü"
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    separators = [
        ".\n" if n % 50 == 0 else ". " if n % 10 == 0 else " "
        for n in range(1, num_words)
    ]
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column with the sentinel value ``mine`` for each internal and given column name."""
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *names)}
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return rows_of(
        pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    shingles = [b" ".join(words[start : start + shingle_size]) for start in starts]
    hashes = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_span_removal(rows: Sequence[tuple], min_length: int) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes, using a brute-force substring index."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids, results = {}, []
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for start in range(len(content) - min_length + 1):
            first_doc_ids.setdefault(content[start : start + min_length], doc_id)
    for doc_id, content in contents:
        spans = []
        for start in range(len(content) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[content[start : start + min_length]] < doc_id
            ):
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + min_length))
        bounds = [0, *(offset for span in spans for offset in span), len(content)]
        kept_bytes = b"".join(
            content[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        results.append((doc_id, spans, kept_bytes))
    return results
