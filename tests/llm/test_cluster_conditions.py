"""Test that results are unchanged with broadcast joins disabled and after executor loss."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tallyframe.llm import queries
from tallyframe.llm.recipe import read_corpus_table
from tallyframe.operators import joins
from tallyframe.session import scoped_settings
from tallyframe.sources.filesystem import FileSystem
from tallyframe.workspace import shared_folder
from tests.support import assert_same_rows, rows_of
from tests.test_cluster_conditions import simulate_executor_loss

MATERIALIZING_QUERIES = [
    queries.archived_pages,
    queries.url_verdicts,
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    corpus_pipeline.run,
]
ALTERNATE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.caseSensitive": "true",
}


@pytest.fixture(scope="module")
def tables_with_copies(spark, small_data, tmp_path_factory) -> str:
    """Write the sample tables with a third of the rows duplicated, once as is and once with a new ID."""
    data_dir = tmp_path_factory.mktemp("copies")
    for name in ("documents", "labels", "pages", "embeddings"):
        df = read_corpus_table(spark, small_data, name)
        id_col = df.columns[0]
        subset = df.filter(col(id_col) % 3 == 0)
        duplicates = subset.union(subset.withColumn(id_col, col(id_col) + 10_000))
        df.union(duplicates).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", MATERIALIZING_QUERIES)
def test_results_match_without_broadcast_and_after_executor_loss(
    spark, tables_with_copies, tokenizer_dir, monkeypatch, query
):
    expected = rows_of(query(spark, tables_with_copies))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with scoped_settings(spark, ALTERNATE_SETTINGS):
        result = query(spark, tables_with_copies)
        simulate_executor_loss(spark)
        assert expected
        assert_same_rows(result, expected)
    names = FileSystem(spark).names_in(shared_folder(spark))
    assert not [name for name in names if name.startswith("scratch")]
