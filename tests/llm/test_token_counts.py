"""Test that trie-based token counts match segmenting each pre-token independently."""

import math
import re

import pytest
import sentencepiece

from tallyframe.llm import queries, recipe
from tallyframe.llm.token_counts import PrefixTrie, count_tokens
from tallyframe.llm.vocabularies import (
    UnigramModel,
    read_unigram_model,
    vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, rows_of

# Appending these protobuf bytes to a SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return vocabulary_path(recipe.PIECE_MODEL_FILE, tokenizer_dir)


@pytest.fixture(scope="module")
def model(model_path):
    return read_unigram_model(model_path)


def reference_token_count(text: str | None, model: UnigramModel) -> int:
    unknown_score = min(model.scores.values()) - 10
    total = 0
    for word in re.findall(" +[^ ]*", f" {text}" if text else ""):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            pieces = [word[start:end] for start in range(max(end - 16, 0), end)]
            transitions = [
                (len(piece), model.scores[piece], 1)
                for piece in pieces
                if piece in model.scores
            ]
            if pieces[-1] not in model.scores:
                transitions.append((1, unknown_score, len(pieces[-1].encode())))
            candidates = [
                (best[-size][0] + score, best[-size][1] + n)
                for size, score, n in transitions
            ]
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        total += best[-1][1]
    return total


def test_shared_prefix_is_scored_once():
    scores = {" ": -3.0, "a": -3.0, "b": -3.0, " ab": -4.0, "abc": -0.5, "c": -9.0}
    trie = PrefixTrie(UnigramModel(scores, byte_fallback=False))
    assert [trie.count(text) for text in ("ab", "abc", "abé", "ab ab abc")] == [
        1,
        2,
        2,
        4,
    ]
    assert trie.nodes == len(["", " ", " a", " ab", " abc", " abé"])


def test_converts_merge_ranks_to_log_probabilities(model):
    assert math.fsum(map(math.exp, model.scores.values())) == pytest.approx(1)
    assert model.byte_fallback and "<s>" not in model.scores


def test_counts_match_sentencepiece_unigram_encoder(model_path, model):
    unigram_proto = model_path.read_bytes() + UNIGRAM_MODEL_OVERRIDE
    reference = sentencepiece.SentencePieceProcessor(model_proto=unigram_proto)
    ids = {
        piece: reference.piece_to_id(piece.replace(" ", "▁")) for piece in model.scores
    }
    scores = {piece: reference.get_score(piece_id) for piece, piece_id in ids.items()}
    trie = PrefixTrie(UnigramModel(scores, byte_fallback=True))
    for word in [*generate_text(1, 2_000).split(" "), "a😀b", "internationalization"]:
        assert trie.count(word) == len(reference.encode(word)), word


def test_trie_reset_does_not_change_counts(model):
    text = generate_text(2, 500)
    small_trie = PrefixTrie(model, max_nodes=50)
    assert small_trie.count(text) == reference_token_count(text, model)
    assert small_trie.nodes < 80


def test_sample_documents_match_brute_force(spark, small_data, model):
    rows = read_stored_rows(small_data, "documents", "doc_id", "text")
    result = queries.unigram_token_counts(spark, small_data)
    assert "Exchange" not in physical_plan(result)
    assert_same_rows(
        result, [(doc_id, reference_token_count(text, model)) for doc_id, text in rows]
    )


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ab" * 50_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    result = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens"), model
    )
    expected = [
        (doc_id, reference_token_count(text, model), "mine") for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "n_tokens", "tokens"), expected)
    assert rows_of(count_tokens(make_documents_df(spark, []), model)) == []
