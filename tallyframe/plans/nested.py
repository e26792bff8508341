"""Queries that build and flatten structs, arrays and maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_size, col, get

from tallyframe.functions.sort_keys import ascending
from tallyframe.functions.text import split_words
from tallyframe.operators import nested
from tallyframe.operators.nulls import drop_missing
from tallyframe.operators.ordering import number_pages
from tallyframe.reports.sales import DOCUMENT_LINE, build_invoice_documents
from tallyframe.sources.store import open_store
from tallyframe.sources.tables import read_table, row_location_hash

_LINE_ORDER = "stock_code NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST"
_DOCUMENT = f"""count(*) AS line_count, list_sort(list_distinct(list(stock_code))) AS stock_codes,
    list(struct_pack(stock_code, quantity, unit_price) ORDER BY {_LINE_ORDER}) AS lines"""


def line_struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each line's description and invoice number into a struct, then extract the fields.

    The ``complex`` struct is non-null even when both of its fields are null.
    """
    fields = ["description", "invoice_no"]
    lines = read_table(spark, data_dir, "day_lines").select("line_id", *fields)
    return nested.unpack_struct(nested.pack_struct(lines, "complex", fields), "complex")


LINE_STRUCT_FIELDS_SQL = """
SELECT line_id, struct_pack(description, invoice_no) AS complex, description, invoice_no
FROM day_lines
"""


def description_word_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split descriptions into word arrays and add the first word, array size and a WHITE flag.

    Consecutive, leading and trailing spaces produce empty strings, so the split is reversible.
    """
    lines = read_table(spark, data_dir, "day_lines")
    return lines.select("line_id", split_words("description").alias("words")).select(
        "*",
        get("words", 0).alias("first_word"),
        array_size("words").alias("word_count"),
        array_contains("words", "WHITE").alias("has_white"),
    )


DESCRIPTION_WORD_ARRAYS_SQL = """
SELECT line_id, string_split(description, ' ') AS words, words[1] AS first_word,
    len(words)::INT AS word_count, list_contains(words, 'WHITE') AS has_white
FROM day_lines
"""


def description_word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each description into one row per word, with its position and source line columns.

    Positions are zero-based, and empty strings between consecutive spaces also get rows. Lines with
    a null description produce no rows.
    """
    lines = read_table(spark, data_dir, "day_lines")
    words = nested.explode_array(lines, split_words("description"), "word")
    return words.select("line_id", "position", "invoice_no", "description", "word")


DESCRIPTION_WORD_ROWS_SQL = """
SELECT line_id, unnest(range(len(words)))::INT AS position, invoice_no, description,
    unnest(words) AS word
FROM (SELECT *, string_split(description, ' ') AS words FROM day_lines)
"""


def description_map_lookup(
    spark: SparkSession, data_dir: str, *, key: str = "WHITE METAL LANTERN"
) -> DataFrame:
    """Build a description-to-invoice map per line, look up ``key`` and explode the map.

    Map keys can't be null, so lines with a null description are dropped.
    """
    return (
        read_table(spark, data_dir, "day_lines")
        .transform(nested.pack_map, "complex_map", "description", "invoice_no")
        .select("line_id", "complex_map", col("complex_map")[key].alias("looked_up"))
        .transform(nested.unfold_map, "complex_map", "entry_key", "entry_value")
    )


DESCRIPTION_MAP_LOOKUP_SQL = """
SELECT line_id, map([description], [invoice_no]) AS complex_map,
    if(description = 'WHITE METAL LANTERN', invoice_no, NULL) AS looked_up,
    description AS entry_key, invoice_no AS entry_value
FROM day_lines WHERE description IS NOT NULL
"""


def invoice_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build one nested document per invoice and export the documents as JSON Lines.

    Each document is a single value, which Spark limits to 2 GB; :func:`invoice_document_pages`
    avoids this limit. The result is read from a Parquet copy to avoid parsing the JSON export.
    """
    documents = build_invoice_documents(read_table(spark, data_dir, "invoice_lines"))
    with open_store(spark, output, "invoice-documents").commit() as commit:
        stored = commit.write("invoices", documents)
        commit.write("documents", stored, file_format="json", ignoreNullFields="false")
    return stored


INVOICE_DOCUMENTS_SQL = f"""
SELECT invoice_no, {_DOCUMENT} FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""


def invoice_document_pages(
    spark: SparkSession, data_dir: str, *, lines_per_page: int = 500
) -> DataFrame:
    """Paginate invoices into nested documents of at most ``lines_per_page`` lines each."""
    lines = drop_missing(
        read_table(spark, data_dir, "invoice_lines"), names=["invoice_no"]
    )
    sort_keys = [ascending(name) for name in DOCUMENT_LINE]
    paged = number_pages(
        lines,
        ["invoice_no"],
        sort_keys,
        lines_per_page,
        tie_breaker=row_location_hash(),
    )
    return build_invoice_documents(paged, ["invoice_no", "page"], rows=lines.count())


INVOICE_DOCUMENT_PAGES_SQL = f"""
WITH paged AS (
    SELECT *, ceil(row_number() OVER (PARTITION BY invoice_no ORDER BY {_LINE_ORDER}) / 500) AS page
    FROM invoice_lines WHERE invoice_no IS NOT NULL
)
SELECT invoice_no, page::BIGINT AS page, {_DOCUMENT} FROM paged GROUP BY invoice_no, page
"""
