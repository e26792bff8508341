"""Queries that run each corpus operator on a full table, with reference SQL where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from tallyframe.llm import bpe, mixing, recipe, toxicity, warc_reader, warc_writer
from tallyframe.llm.embedding_dedup import cluster_embeddings
from tallyframe.llm.quality import REMOVAL_REASONS, clean_documents
from tallyframe.llm.recipe import read_corpus_table
from tallyframe.llm.rows import utf8_bytes
from tallyframe.llm.simhash import cluster_by_simhash
from tallyframe.llm.suffix_dedup import remove_duplicate_spans
from tallyframe.llm.token_counts import count_tokens
from tallyframe.llm.url_filter import RULE_SCHEMA, classify_urls
from tallyframe.llm.vocabularies import read_unigram_model, vocabulary_path
from tallyframe.workspace import checkpoint, new_folder


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC files in ``output``, then read them back and return record metadata."""
    archive_dir = output or new_folder(spark, "archives")
    warc_writer.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload = col("payload")
    payload_columns = {
        "payload_bytes": length(payload).cast("bigint"),
        "payload_digest": warc_writer.payload_digest(payload),
    }
    records_df = warc_reader.read_archives(spark, archive_dir).withColumns(
        payload_columns
    )
    metadata_df = checkpoint(records_df.drop("payload", "headers", "file", "url"))
    resolved_df = warc_reader.resolve_revisits(metadata_df, list(payload_columns))
    return resolved_df.select(
        "page_id", *payload_columns, "record_type", "refers_to", "fault"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, one row per document and epoch, counting words as tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return recipe.mix_sources(docs.select("doc_id", "text", "lang", "source")).select(
        "doc_id",
        recipe.source_domain().alias("domain"),
        "lang",
        "source",
        mixing.word_count().cast("bigint").alias("n_tokens"),
        "epoch",
        "epoch_order",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in recipe.URL_RULES])
    rules_df = spark.range(0, 1, 1, 1).select(
        inline(rule_array.cast(f"array<struct<{RULE_SCHEMA}>>"))
    )
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
    WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, recipe.URL_RULES))}),
    parsed AS (
        SELECT row_number() OVER () AS place, page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parsed p LEFT JOIN rules r
        ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(r.host || r.path) DESC) = 1
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, holding out 25% of labels."""
    return recipe.score_toxicity(
        _read_document_texts(spark, data_dir), data_dir
    ).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_sentences",
        "toxic_sentences",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return clean_documents(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *[f"n_{reason}_lines" for reason in REMOVAL_REASONS],
        "lost_chars",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded bytes."""
    ranks = recipe.load_bpe_ranks(tokenizer_dir)
    return bpe.encode_and_decode(
        _read_document_texts(spark, data_dir), ranks, packed=True
    ).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its cluster and its keep flag."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing 50-byte substrings seen in an earlier document."""
    n_bytes = length(utf8_bytes("text")).cast("bigint")
    return remove_duplicate_spans(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return cluster_by_simhash(_read_document_texts(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    model = read_unigram_model(vocabulary_path(recipe.PIECE_MODEL_FILE, tokenizer_dir))
    return count_tokens(_read_document_texts(spark, data_dir), model).select(
        "doc_id", "n_tokens"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
