"""Production configuration shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from tallyframe.llm import mixing, toxicity
from tallyframe.llm.url_filter import ALLOW, BLOCK
from tallyframe.llm.vocabularies import read_ranks, vocabulary_path
from tallyframe.sources.tables import table_path

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Documents have a source column but no domain. Unlisted sources default to "web".
SOURCES_BY_DOMAIN = {
    "news": ("src1", "src2", "src3", "src4", "src5", "src6"),
    "books": ("src7", "src8", "src9", "src10"),
    "encyclopedia": ("src11",),
}
DOMAIN_WEIGHTS = {"web": 0.45, "news": 0.2, "books": 0.2, "encyclopedia": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05
BUDGET_SHARE = 0.8
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the full ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def score_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels outside the holdout set and score all documents."""
    train_labels_df = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return toxicity.train(docs, train_labels_df).score(docs)


def source_domain() -> Column:
    """Map a document's source to its domain."""
    cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in SOURCES_BY_DOMAIN.items()
    ]
    return coalesce(*cases, lit("web"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Sample the training mixture, weighted by domain, then language, then equally by source."""
    levels = [
        mixing.Level.weighted(source_domain(), DOMAIN_WEIGHTS),
        mixing.Level.weighted("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        mixing.Level.weighted("source", {}),
    ]
    return mixing.sample_mixture(
        docs, levels, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS
    )


def load_bpe_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the byte-level BPE vocabulary used to encode the corpus."""
    return read_ranks(vocabulary_path(BPE_RANKS_FILE, tokenizer_dir))
