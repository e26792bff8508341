"""Test that the rank-queue BPE encoder matches tiktoken and that decoding restores the text."""

import hashlib
import random
import struct
import time
import unicodedata
from array import array
from itertools import product

import pytest
import tiktoken

from tallyframe.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, physical_plan, rows_of


def test_rank_queue_orders_by_rank_then_position():
    rng = random.Random(1)
    queue = bpe.RankQueue(70_000)
    entries = [
        (rng.choice([0, 255, 256, 69_999]), rng.randrange(99)) for _ in range(500)
    ]
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)
    assert list(queue.drain()) == []


@pytest.mark.parametrize("seed", range(10))
def test_encoder_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 35)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    encoder = bpe.Encoder(ranks, cache_bytes=2_000)
    for _ in range(300):
        word = "".join(rng.choices("ab", [3, 1], k=rng.randint(1, 60)))
        assert array("i", encoder[word]).tolist() == reference.encode_ordinary(word)
    assert len(encoder) < 20


def test_encodes_long_pre_token_in_near_linear_time(ranks):
    def time_encoding(size: int) -> float:
        word = "".join(random.Random(size).choices("ACGT", k=size)) + "a" * size
        start_time = time.process_time()
        bpe.Encoder(ranks)[word]
        return time.process_time() - start_time

    assert time_encoding(200_000) < 100 * time_encoding(10_000)


def test_sample_documents_match_tiktoken(spark, small_data, published_bpe):
    expected = []
    for doc_id, text in read_stored_rows(small_data, "documents", "doc_id", "text"):
        ids = published_bpe.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result = queries.bpe_round_trip(spark, small_data)
    assert "Exchange" not in physical_plan(result)
    assert physical_plan(result).count("both_ways(") == 1
    assert_same_rows(result, expected)


def test_round_trips_edge_case_texts_and_assigned_code_points(
    spark, ranks, published_bpe
):
    characters = [chr(code) for code in range(0x20000)]
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "".join(f"a{c}'s  {c}1" for c in assigned),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "token_ids", "decoded"
    )
    expected = [
        (
            doc_id,
            published_bpe.encode_ordinary(text or ""),
            (text or "").encode(),
            "mine",
        )
        for doc_id, text in rows
    ]
    result = bpe.decode(bpe.encode(docs, ranks), ranks).toArrow()
    actual = (
        result.select(["doc_id", "token_ids", "decoded", "content"])
        .to_pydict()
        .values()
    )
    assert list(zip(*actual)) == expected


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = [
        (None,),
        ([],),
        ([ranks[b"a"], None],),
        ([-5],),
        ([10**6],),
        ([ranks[b"\xc3"]],),
    ]
    decoded = bpe.decode(
        make_df(spark, rows, "token_ids array<int>").coalesce(1), ranks
    )
    assert [value for _, value in rows_of(decoded)] == [
        None,
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, ranks):
    assert rows_of(bpe.encode_and_decode(make_documents_df(spark, []), ranks)) == []
    result = bpe.encode_and_decode(
        make_documents_df(spark, [(1, None)]), ranks, packed=True
    )
    assert rows_of(result) == [(1, None, b"", b"")]
    with pytest.raises(ValueError, match="256"):
        bpe.encode(make_documents_df(spark, []), {b"a": 0})
