"""Sentence-level toxicity detection from document-level labels using multiple-instance learning.

A sentence is toxic with probability ``sigmoid(bias + sum of its feature weights)``, and a document
is toxic if any of its sentences is (noisy-or). Training maximises the likelihood of the document
labels, which attributes each toxic label to the sentences most likely to be toxic.
Features (cues) are words and stems that Spark selects from the labelled texts; no predefined
word list is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from tallyframe.functions.columns import column
from tallyframe.llm import arrays
from tallyframe.llm.rows import text_or_empty, with_struct_fields
from tallyframe.llm.sentences import Sentences
from tallyframe.llm.tasks import configure_executors, release_unused_memory
from tallyframe.workspace import checkpoint, scratch_table

TOXICITY_THRESHOLD = 0.3
DOCUMENTS_PER_LABEL = 20_000
MAX_FEATURES = 20_000

_CHUNK_BYTES = 2**19
_COUNT_BATCH_BYTES = 2**20
_PREFILTER_BITS = 20
_MIN_RATE_RATIO = 4
_MIN_SIGNIFICANCE_SCORE = 6.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_L1_PENALTY = 0.02
_L2_PENALTY = 0.003
# Fraction of features dropped at each step, so that co-occurring insults also score on their own.
_DROPOUT = 0.1
# Fraction of documents labelled toxic without any evidence in their text.
_LABEL_NOISE = 0.01
_RESULT_SCHEMA = (
    "score double, n_sentences int, "
    "toxic_sentences array<struct<start: int, sentence: string, score: double>>"
)


class _FeatureMatches(NamedTuple):
    """A mask of sentences that contain words, and the distinct (sentence, feature) index pairs."""

    has_words: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray


class _FeatureMatcher:
    """Binary search over sorted feature hashes, with a prefilter that rejects most non-matches."""

    def __init__(self, cues: np.ndarray):
        self._cues = cues
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[cues >> 64 - _PREFILTER_BITS] = True

    def hits(self, sentences: Sentences) -> _FeatureMatches:
        sentence_idx, hashes = sentences.features()
        has_words = np.bincount(sentence_idx, minlength=len(sentences.owners)) > 0
        candidates = np.flatnonzero(self._sieve[hashes >> 64 - _PREFILTER_BITS])
        feature_idx = np.searchsorted(self._cues, hashes[candidates]).clip(
            max=len(self._cues) - 1
        )
        pairs = np.unique(
            (sentence_idx[candidates] << 32 | feature_idx)[
                self._cues[feature_idx] == hashes[candidates]
            ]
        )
        return _FeatureMatches(has_words, pairs >> 32, pairs & 2**32 - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Up to ``MAX_FEATURES`` sorted feature hashes, their weights, and the sentence-level bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(
        self,
        docs: DataFrame,
        *,
        text: str = "text",
        sentence_threshold: float = TOXICITY_THRESHOLD,
    ) -> DataFrame:
        """Add per-document ``score``, ``n_sentences`` and ``toxic_sentences`` without a shuffle.

        ``toxic_sentences`` lists the sentences that individually reach the threshold, with
        ``start`` as a zero-based character offset. A null text, or one with no matching features,
        scores 0. Each row is scored independently from its text alone: duplicates are preserved,
        and empty input gives empty output. Existing columns with the same names are overwritten.
        """
        configure_executors(docs.sparkSession)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _FeatureMatcher(self.cues)
            for texts in batches:
                for chunk in arrays.chunk_by_bytes(texts, _CHUNK_BYTES):
                    yield self._score_portion(chunk, matcher, sentence_threshold)

        return with_struct_fields(
            docs, arrow_udf(score_batches, _RESULT_SCHEMA)(_sanitize_text(text))
        )

    def _score_portion(
        self, texts: pa.Array, matcher: _FeatureMatcher, threshold: float
    ) -> pa.Array:
        sentences = Sentences.of(texts)
        matches = matcher.hits(sentences)
        doc_idx = sentences.owners
        logits = self.bias + np.bincount(
            matches.sentence, self.weights[matches.cue], len(doc_idx)
        )
        # Subtract each sentence's baseline hazard so that length alone cannot make a text toxic.
        hazards = np.logaddexp(0, logits) - np.logaddexp(0, self.bias)
        scores = -np.expm1(-hazards)

        toxic_idx = np.flatnonzero(matches.has_words & (scores >= threshold))
        lengths = pc.utf8_length(sentences.texts).to_numpy()
        char_offsets = np.cumsum(lengths) - lengths
        toxic_texts = pc.ascii_ltrim_whitespace(sentences.texts.take(toxic_idx))
        starts = (
            char_offsets[toxic_idx]
            - char_offsets[np.searchsorted(doc_idx, doc_idx[toxic_idx])]
        )
        starts += lengths[toxic_idx] - pc.utf8_length(toxic_texts).to_numpy()
        sentence_fields = {
            "start": starts.astype(np.int32),
            "sentence": pc.ascii_rtrim_whitespace(toxic_texts).cast(pa.string()),
            "score": scores[toxic_idx],
        }
        offsets = np.searchsorted(doc_idx[toxic_idx], np.arange(len(texts) + 1))
        result = {
            "score": np.abs(np.expm1(-np.bincount(doc_idx, hazards, len(texts)))),
            "n_sentences": np.bincount(doc_idx, matches.has_words, len(texts)).astype(
                np.int32
            ),
            "toxic_sentences": pa.ListArray.from_arrays(
                offsets, _build_struct_array(sentence_fields)
            ),
        }
        return _build_struct_array(result)


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    documents_per_label: int = DOCUMENTS_PER_LABEL,
    seed: int = 42,
) -> ToxicityModel:
    """Train on a seeded, stratified sample of at most ``documents_per_label`` rows per class.

    The sample is reweighted to the original class distribution. Texts stay on the executors, and
    only the indices of matched features are collected. Labels other than 0 and 1, and null keys,
    are ignored. Rows are deduplicated by key, taking the maximum label (toxic if any label is)
    and the maximum text. If there are no toxic examples, the model scores everything 0.
    """
    configure_executors(docs.sparkSession)
    texts = docs.select(column(key), _sanitize_text(text)).toDF("id", "text")
    doc_labels = labels.select(column(key), column(label).try_cast("int")).toDF(
        "id", "toxic"
    )
    doc_labels = (
        doc_labels.filter("toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = checkpoint(doc_labels.join(texts.select("id").distinct(), "id"))
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())
    if 1 not in label_counts:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)

    sort_keys = xxhash64(lit(seed), "id"), "id"
    clean_df, toxic_df = (
        doc_labels.filter(col("toxic") == value)
        .orderBy(*sort_keys)
        .limit(documents_per_label)
        for value in (0, 1)
    )
    sampled = texts.join(broadcast(clean_df.union(toxic_df)), "id")
    sample_sizes = [
        min(label_counts.get(value, 0), documents_per_label) for value in (0, 1)
    ]
    with scratch_table(
        sampled.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    ) as sample:
        cues = _select_features(sample, *sample_sizes)
        bags = _build_feature_bags(sample, cues).toArrow().sort_by("id")
    class_weights = np.array(
        [label_counts.get(value, 0) / max(sample_sizes[value], 1) for value in (0, 1)]
    )
    weights, bias = _fit(bags, len(cues), class_weights / class_weights[1], seed)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def _sanitize_text(text: str) -> Column:
    return make_valid_utf8(text_or_empty(text))


def _build_struct_array(fields: dict) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _select_features(
    sample: DataFrame, n_clean_docs: int, n_toxic_docs: int
) -> np.ndarray:
    """Return the sorted hashes of features significantly overrepresented in toxic documents."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        for table in arrays.rebatch_by_bytes(batches, "text", _COUNT_BATCH_BYTES):
            sentences = Sentences.of(table["text"].combine_chunks())
            sentence_idx, hashes = sentences.features()
            features = pa.array(hashes).dictionary_encode()
            pairs = np.sort(
                sentences.owners[sentence_idx] << 32 | features.indices.to_numpy()
            )
            doc_idx, feature_idx = np.divmod(pairs[arrays.is_run_start(pairs)], 2**32)
            labels, n_features = table["toxic"].to_numpy()[doc_idx], len(
                features.dictionary
            )
            counts = [
                np.bincount(feature_idx[labels == value], minlength=n_features)
                for value in (0, 1)
            ]
            yield pa.record_batch(
                [features.dictionary, *counts], ["feature", "clean", "toxic"]
            )

    counts = sample.mapInArrow(
        count_documents, "feature bigint, clean bigint, toxic bigint"
    )
    totals = (
        counts.groupBy("feature")
        .sum("clean", "toxic")
        .toDF("feature", "clean", "toxic")
    )
    clean_count = col("clean")
    toxic_count = col("toxic")

    def log_ratio_term(observed: Column, n_docs: int) -> Column:
        expected = (clean_count + toxic_count) * n_docs / (n_clean_docs + n_toxic_docs)
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    significance = log_ratio_term(clean_count, n_clean_docs) + log_ratio_term(
        toxic_count, n_toxic_docs
    )
    is_overrepresented = (
        toxic_count * n_clean_docs >= _MIN_RATE_RATIO * clean_count * n_toxic_docs
    )
    candidates = totals.filter(
        is_overrepresented & (significance >= _MIN_SIGNIFICANCE_SCORE)
    )
    top_features = candidates.orderBy(significance.desc(), "feature").limit(
        MAX_FEATURES
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _build_feature_bags(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    """Return each document's label, sentence count, and matched sentence and feature indices."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = _FeatureMatcher(cues)
        for table in arrays.rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
            sentences = Sentences.of(table["text"].combine_chunks())
            matches = matcher.hits(sentences)
            doc_idx = sentences.owners
            offsets = np.searchsorted(
                doc_idx[matches.sentence], np.arange(table.num_rows + 1)
            )
            columns = {
                "id": table["id"],
                "toxic": table["toxic"],
                "size": np.bincount(
                    doc_idx[matches.has_words], minlength=table.num_rows
                ),
                "sentences": pa.ListArray.from_arrays(
                    offsets, matches.sentence.astype(np.int32)
                ),
                "cues": pa.ListArray.from_arrays(offsets, matches.cue.astype(np.int32)),
            }
            yield from pa.table(columns).to_batches()

    schema = "id bigint, toxic int, size bigint, sentences array<int>, cues array<int>"
    return sample.withColumn("id", xxhash64("id")).mapInArrow(featurize_batches, schema)


def _fit(
    bags: pa.Table, n_features: int, class_weights: np.ndarray, seed: int
) -> tuple[np.ndarray, float]:
    """Maximise the noisy-or likelihood with Adam, keeping the weights sparse and non-negative."""
    labels = bags["toxic"].to_numpy()
    bag_sizes = bags["size"].to_numpy()
    sentence_idx, feature_idx = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("sentences", "cues")
    )
    match_bag_idx = np.repeat(
        np.arange(len(labels)), pc.list_value_length(bags["cues"])
    )
    is_new_instance = arrays.is_run_start(match_bag_idx, sentence_idx)
    # Collapse a document's sentences without features into one instance, weighted by their count.
    instance_idx = np.cumsum(is_new_instance) - 1
    instance_bag_idx = match_bag_idx[is_new_instance]
    bag_idx = np.concatenate([instance_bag_idx, np.arange(len(labels))])
    multiplicity = np.concatenate(
        [
            np.ones(len(instance_bag_idx)),
            bag_sizes - np.bincount(instance_bag_idx, minlength=len(labels)),
        ]
    )
    sample_weights = class_weights[labels]
    rng = np.random.default_rng(seed)

    parameters = np.zeros(n_features + 1)
    parameters[-1] = np.log(
        (sample_weights @ labels) / max(sample_weights @ bag_sizes, 1)
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        keep_mask = (rng.random(n_features) >= _DROPOUT)[feature_idx]
        logits = parameters[-1] + np.bincount(
            instance_idx, parameters[feature_idx] * keep_mask, len(bag_idx)
        )
        hazards = np.logaddexp(0, logits)
        toxicity = -np.expm1(
            -np.bincount(bag_idx, multiplicity * hazards) - _LABEL_NOISE
        )
        hazard_grad = sample_weights * (1 - labels / toxicity)
        logit_grad = hazard_grad[bag_idx] * multiplicity * -np.expm1(-hazards)
        weight_grad = np.bincount(
            feature_idx, logit_grad[instance_idx] * keep_mask, n_features
        )
        penalty_grad = _L1_PENALTY + _L2_PENALTY * parameters[:-1]
        gradient = np.append(weight_grad + penalty_grad, logit_grad.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], float(parameters[-1])
