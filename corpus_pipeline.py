"""From raw documents to the token ids of a training mixture, in five stored stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, including any extra ones.
Every stage processes the full text of each document and returns no rows for empty input.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tallyframe.functions.columns import column
from tallyframe.llm import bpe, recipe, simhash, suffix_dedup, toxicity
from tallyframe.llm.rows import utf8_bytes
from tallyframe.session import build_session
from tallyframe.sources.filesystem import FileSystem, escape_glob
from tallyframe.workspace import new_folder, release_shuffles

# Executor JVM heaps are at full size by the last stage, leaving less memory for Python workers.
BPE_CACHE_BYTES = 32 * 2**20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic, including all duplicates. Null and empty texts are kept."""
    scored_df = recipe.score_toxicity(_wrap_documents(docs), sf_dir)
    return scored_df.filter(col("score") < toxicity.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Blank texts form a cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a document with a lower ID, and update ``n_chars``.

    A document is dropped if span removal leaves only whitespace. Documents with no removed spans
    pass through unchanged, including those with a null ID or with null or empty text.
    """
    deduped_df = suffix_dedup.remove_duplicate_spans(_wrap_documents(docs))
    document = col("document")
    kept_text = col("kept_text")
    shortened = document.withField("text", kept_text).withField(
        "n_chars", length(kept_text)
    )
    is_unchanged = size("removed_spans") == 0
    updated = when(is_unchanged, document).otherwise(shortened).alias("document")
    return (
        deduped_df.filter(is_unchanged | kept_text.rlike(r"\S"))
        .select(updated)
        .select("document.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, emitting a document once per epoch in which it is sampled.

    Documents with no words are excluded. A null language or source forms its own group, and
    duplicate rows are sampled together.
    """
    return recipe.mix_sources(_wrap_documents(docs, "lang", "source")).select(
        "document.*"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and check that its token IDs round-trip. Null text yields no tokens."""
    text_df = docs.select("doc_id", "lang", "source", "text")
    return bpe.encode_and_decode(
        text_df, recipe.load_bpe_ranks(), cache_bytes=BPE_CACHE_BYTES
    ).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == utf8_bytes("text")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage is checkpointed as Parquet in ``<output>/<stage name>`` and read back by the next
    stage. ``output`` defaults to a new directory under the cluster's shared directory. A
    checkpoint is renamed to its final path only once fully written, so rerunning with the same
    ``output`` resumes after the last completed stage.
    """
    output_dir = output or new_folder(spark, "corpus")
    fs = FileSystem(spark)
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in fs.names_in(output_dir):
            staging_path = f"{output_dir}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.rename(staging_path, f"{output_dir}/{name}")
            release_shuffles(spark)
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs


def main() -> None:
    """Run the pipeline from the command line, or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that keeps each stage's table")
    args = parser.parse_args()
    encoded_df = run(build_session("corpus-pipeline"), args.tables, args.output)
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


def _wrap_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a pass-through ``document`` struct."""
    document = struct(*map(column, docs.columns)).alias("document")
    return docs.select("doc_id", "text", *extra_cols, document)


if __name__ == "__main__":
    main()
