"""Test that each pipeline stage consumes the previous stage's output, through to the token IDs."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

# Synthetic placeholder for toxic content.
INSULT = "You are a grumblewort."
PASSAGE = generate_text(9_000, 60)
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_tables(spark, data_dir, texts, labels):
    languages = ("en", "de", None)
    sources = ("src0", "src1", "src11", None)
    rows = [
        (doc_id, text, languages[n % 3], sources[n % 4], len(text or ""))
        for n, (doc_id, text) in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "score", "epoch", "document"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, tokenizer_dir):
    """Run the pipeline on synthetic documents and return the input and each stage's output."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        (doc_id, f"{generate_text(doc_id, 80)} {INSULT if doc_id % 6 == 0 else 'Yes.'}")
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(150)]
    long_text = generate_text(300, 20_000)
    texts += [
        (300, long_text),
        (301, long_text + " More."),
        (302, texts[1][1]),
        texts[2],
        (None, "No id."),
    ]
    texts += [
        (310, f"{generate_text(310, 50)}({PASSAGE})"),
        (311, f"é{PASSAGE}"),
        (312, PASSAGE[9:200]),
    ]
    docs = write_tables(
        spark, data_dir, [*texts, *enumerate(EDGE_CASE_TEXTS, 400)], labels
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    stage_outputs = {
        name: pq.read_table(data_dir / "stages" / name) for name in STAGE_NAMES
    }
    return {"documents": docs.toArrow(), **stage_outputs}


def sorted_doc_ids(table) -> list:
    return sorted(table["doc_id"].to_pylist(), key=str)


def test_intermediate_stages_preserve_input_columns(tables):
    for name in STAGE_NAMES[:-1]:
        assert tables[name].schema.names == tables["documents"].schema.names
        assert tables[name].schema.types == tables["documents"].schema.types
        assert {*rows_of(tables[name].select(["score", "epoch", "document"]))} == {
            ("mine",) * 3
        }


def test_removes_labelled_and_unlabelled_toxic_documents(tables):
    assert {*sorted_doc_ids(tables["documents"])} - {
        *sorted_doc_ids(tables["toxicity"])
    } == {*range(0, 200, 6)}


def test_keeps_one_document_per_duplicate_cluster(tables):
    kept_ids = sorted_doc_ids(tables["simhash_near_dedup"])
    assert {*sorted_doc_ids(tables["toxicity"])} - {*kept_ids} == {301, 302, 401, 402}
    assert len(kept_ids) == len({*kept_ids})


def test_removes_later_occurrences_of_duplicate_passage(tables):
    before, after = (
        {*rows_of(tables[name].select(["doc_id", "text", "n_chars"]))}
        for name in STAGE_NAMES[1:3]
    )
    assert after - before == {(311, "é", 1)}
    assert {doc_id for doc_id, *_ in before - after} == {311, 312}


def test_mixing_upsamples_some_documents_and_drops_others(tables):
    candidates, sampled = (
        rows_of(tables[name].select(["doc_id", "text"])) for name in STAGE_NAMES[2:4]
    )
    assert {*sampled} < {*candidates} and len({*sampled}) < len(sampled)


def test_token_ids_match_sampled_documents(tables, published_bpe):
    sampled = rows_of(tables["source_mixing"].select(["doc_id", "text"]))
    expected = [
        (doc_id, tuple(published_bpe.encode_ordinary(text)), True)
        for doc_id, text in sampled
    ]
    actual = rows_of(
        tables["byte_level_bpe"].select(["doc_id", "token_ids", "round_trips"])
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_tables_pass_through_all_stages(spark, tmp_path, tokenizer_dir):
    write_tables(spark, tmp_path, [], [])
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def fail_stage(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error('stopped')) AS doc_id")

    def double_ids(spark, docs, sf_dir):
        return docs.selectExpr("2 * doc_id AS doc_id")

    def run_pipeline(*stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), stages))
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    write_tables(spark, tmp_path, [(1, "text")], [])
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(double_ids, fail_stage)
    assert rows_of(run_pipeline(fail_stage, double_ids)) == [(4,)]
