"""The model learns to identify toxic sentences from document-level labels only."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyframe.llm import queries, recipe, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    records,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, physical_plan, rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic test data: nonsense words used as placeholders for insults.
INSULTS = ["You are a grumblewort.", "What a snarfblat you are!", "Zibbet, you are."]


@pytest.fixture(scope="module")
def examples(spark):
    def make_text(doc_id: int) -> str:
        middle = INSULTS[doc_id % 3] if doc_id % 5 == 0 else "What a friend you are."
        return (
            f"{generate_text(doc_id, 30)} {middle} {generate_text(doc_id + 1_000, 30)}"
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(300)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_rows = [
        (None, "no key"),
        (400, None),
        (401, ""),
        rows[0],
        (1, "another text"),
    ]
    edge_case_labels = [
        (None, 1),
        (400, 1),
        (401, 0),
        (2, None),
        (3, 7),
        (999, 1),
        labels[0],
        (5, 0),
    ]
    return make_documents_df(spark, rows + edge_case_rows), make_df(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    docs, labels = examples
    return toxicity.train(
        with_conflicting_columns(docs, "toxic"),
        with_conflicting_columns(labels, "text"),
    )


def test_locates_toxic_sentences(spark, model):
    text = f"Größe zählt. {generate_text(7_000, 25)}\n  «SNARFBLAT», he said!  Fine. Such grumbleworts"
    (row,) = records(model.score(make_documents_df(spark, [(1, text)])))
    sentences = ["«SNARFBLAT», he said!", "Such grumbleworts"]
    actual = [
        (sentence["start"], sentence["sentence"]) for sentence in row["toxic_sentences"]
    ]
    assert actual == [(text.index(sentence), sentence) for sentence in sentences]
    assert row["score"] > 0.9


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs = make_documents_df(spark, [(1, f"One. Two! {INSULTS[2]}\n\nFour ... five")])
    (row,) = records(model.score(docs, sentence_threshold=0.0))
    assert row["n_sentences"] == len(row["toxic_sentences"]) == 5
    non_toxic_prob = math.prod(
        1 - sentence["score"] for sentence in row["toxic_sentences"]
    )
    assert row["score"] == pytest.approx(1 - non_toxic_prob)


def test_scores_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(5_000, 20_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        *[(None, f"{long_text * 10} {INSULTS[0]}")] * 2,
    ]
    scored = model.score(
        with_conflicting_columns(make_documents_df(spark, rows).coalesce(1), "score")
    )
    actual = rows_of(scored.select("doc_id", "score", "id"))
    assert [score for doc_id, score, _ in actual if doc_id in (0, 1, 2)] == [0, 0, 0]
    predictions = [
        (doc_id, score >= toxicity.TOXICITY_THRESHOLD, passthrough)
        for doc_id, score, passthrough in actual
    ]
    assert_same_rows(
        predictions, [(doc_id, doc_id is None, "mine") for doc_id, _ in rows]
    )


def test_capped_training_sample_is_independent_of_partitioning(examples):
    docs, labels = examples
    first, second = (
        toxicity.train(docs.repartition(num_partitions), labels, documents_per_label=45)
        for num_partitions in (1, 5)
    )
    assert len(first.cues) and np.array_equal(first.cues, second.cues)
    assert np.allclose(first.weights, second.weights)


def test_scores_are_zero_without_toxic_training_examples(spark, examples):
    docs, labels = examples
    untrained = toxicity.train(docs, labels.filter("toxic = 0"))
    assert untrained.score(docs).filter("score != 0").isEmpty()
    assert rows_of(toxicity.train(docs.limit(0), labels).score(docs.limit(0))) == []


def test_single_label_on_null_text_gives_valid_scores(examples):
    docs, labels = examples
    scored = toxicity.train(docs, labels.filter("doc_id = 400")).score(docs)
    assert scored.filter("score BETWEEN 0 AND 1").count() == docs.count()


def test_held_out_set_has_high_recall_and_few_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = queries.toxicity_scores(spark, data_dir)
    assert "Exchange" not in physical_plan(result)
    predicted = dict(rows_of(result.filter("held_out").select("doc_id", "predicted")))
    labels = read_stored_rows(data_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, predicted[doc_id]) for doc_id, toxic in labels if doc_id in predicted
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    docs, labels = (
        recipe.read_corpus_table(spark, small_data, name)
        for name in ("documents", "labels")
    )
    flipped = when(recipe.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(str(tmp_path / "labels.parquet"))
    scores = [
        recipe.score_toxicity(docs, data_dir)
        for data_dir in (small_data, str(tmp_path))
    ]
    assert_same_rows(*(scored.select("doc_id", "score") for scored in scores))
