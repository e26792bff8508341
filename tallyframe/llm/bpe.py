"""Byte-level BPE encoding and decoding, with the same ids as tiktoken and without a shuffle.

Text is split into pre-tokens, whose bytes are merged lowest rank first, with ties going leftmost.
Scanning all pairs for every merge takes quadratic time, which is slow on a DNA string or a line of
one repeated character. Keeping candidate pairs in a :class:`RankQueue` makes it nearly linear.
"""

from array import array
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyframe.functions.columns import column
from tallyframe.llm import arrays
from tallyframe.llm.rows import utf8_bytes, with_struct_fields
from tallyframe.llm.tasks import configure_executors, release_unused_memory

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 2**20
CACHE_BYTES = 80 * 2**20

_BYTES_PER_CACHE_ENTRY = 120
_CHUNK_SIZE = 2**18
_NO_PAIR = -1


class RankQueue:
    """A priority queue of positions by merge rank: a linked list per rank and a two-level bitmap.

    Bit ``r % 256`` of word ``r // 256`` is set while rank ``r`` has entries, and bit ``w`` of the
    summary while word ``w`` is nonzero. Two find-first-set operations give the lowest rank.
    """

    __slots__ = ("_lists", "_unsorted", "_words", "_summary")

    def __init__(self, num_ranks: int):
        self._lists: list[tuple | None] = [None] * num_ranks
        self._unsorted: set[int] = set()
        self._words = [0] * (num_ranks // 256 + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        tail = self._lists[rank]
        self._lists[rank] = (position, tail)
        if tail is None:
            self._words[rank >> 8] |= 1 << (rank & 255)
            self._summary |= 1 << (rank >> 8)
        elif position > tail[0]:
            self._unsorted.add(rank)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop all entries in (rank, position) order, including those pushed during iteration."""
        lists = self._lists
        words = self._words
        unsorted = self._unsorted
        while summary := self._summary:
            word_bit = summary & -summary
            word_index = word_bit.bit_length() - 1
            bits = words[word_index]
            rank_bit = bits & -bits
            rank = word_index << 8 | rank_bit.bit_length() - 1
            if rank in unsorted:
                self._sort(rank)
            position, tail = lists[rank]
            lists[rank] = tail
            if tail is None:
                words[word_index] = bits ^ rank_bit
                if bits == rank_bit:
                    self._summary = summary ^ word_bit
            yield rank, position

    def _sort(self, rank: int) -> None:
        self._unsorted.remove(rank)
        positions, node = [], self._lists[rank]
        while node:
            position, node = node
            positions.append(position)
        for position in sorted(positions, reverse=True):
            node = (position, node)
        self._lists[rank] = node


class Encoder(dict):
    """Maps a pre-token to its ids as packed 32-bit integers, using a size-bounded cache."""

    def __init__(self, ranks: Mapping[bytes, int], cache_bytes: int = CACHE_BYTES):
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._cache_bytes = self._free_bytes = cache_bytes

    def __missing__(self, pre_token: str) -> bytes:
        piece = pre_token.encode()
        token_id = self._ranks.get(piece)
        ids = array(
            "i", self._merge(piece) if token_id is None else [token_id]
        ).tobytes()
        if self._free_bytes < 0:
            self._forget_newer_half()
        self._free_bytes -= len(pre_token) + len(ids) + _BYTES_PER_CACHE_ENTRY
        self[pre_token] = ids
        return ids

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since pre-tokens first seen later tend to be rarer."""
        while self._free_bytes < self._cache_bytes // 2:
            self._free_bytes += sum(map(len, self.popitem())) + _BYTES_PER_CACHE_ENTRY

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to ``piece`` and return its token ids.

        Parts are identified by start offset. A queue entry is stale if its part's pair has changed.
        """
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(piece)
        next_part = list(range(1, size + 1))
        prev_part = list(range(-1, size))
        pair_rank = [_NO_PAIR] * size
        for part in range(size - 2, -1, -1):
            if (rank := get_rank(piece[part : part + 2])) is not None:
                pair_rank[part] = rank
                push(rank, part)

        for rank, part in self._queue.drain():
            if pair_rank[part] != rank:
                continue
            right = next_part[part]
            end = next_part[part] = next_part[right]
            prev_part[end] = part
            pair_rank[part] = pair_rank[right] = _NO_PAIR
            if (
                end < size
                and (rank := get_rank(piece[part : next_part[end]])) is not None
            ):
                pair_rank[part] = rank
                push(rank, part)
            if part:
                left = prev_part[part]
                rank = pair_rank[left] = get_rank(piece[left:end], _NO_PAIR)
                if rank != _NO_PAIR:
                    push(rank, left)

        ids, part = [], 0
        while part < size:
            ids.append(get_rank(piece[part : next_part[part]]))
            part = next_part[part]
        return ids


class _Codec:
    """Encodes and decodes Arrow arrays. Each worker reuses its instance across tasks."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str, cache_bytes: int):
        self._encoder = Encoder(ranks, cache_bytes)
        self._pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        self._tokens = pa.array(
            map(id_to_token.get, range(self._unknown + 1)), pa.binary()
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        release_unused_memory()
        get_ids = self._encoder.__getitem__
        split = partial(self._pattern.findall, concurrent=False)
        for texts in batches:
            for chunk in arrays.chunk_by_bytes(texts, _CHUNK_SIZE):
                pre_tokens = (
                    split(t.decode(errors="replace")) for t in chunk.to_pylist()
                )
                packed = [
                    b"".join(map(get_ids, doc_pre_tokens))
                    for doc_pre_tokens in pre_tokens
                ]
                data, offsets = arrays.get_bytes_and_offsets(
                    pa.array(packed, pa.binary())
                )
                yield pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32), self._unknown
        )
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(ids), mask=id_lists.is_null()
        )
        return pc.binary_join(tokens, b"")


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    *,
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text into ``token_ids``, replacing any existing column of that name.

    Null or empty text yields no ids, special tokens are treated as ordinary text, and invalid UTF-8
    is replaced with U+FFFD. Rows are encoded independently, so duplicates are preserved and an
    empty table stays empty. ``ranks`` must include all 256 single bytes, and is broadcast.
    """
    codec_bc = _broadcast_codec(docs, ranks, pattern)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return codec_bc.value.encode(batches)

    return docs.withColumn(
        "token_ids", arrow_udf(encode_batches, "array<int>")(utf8_bytes(text))
    )


def decode(
    docs: DataFrame, ranks: Mapping[bytes, int], *, ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded``, replacing any existing column of that name.

    The result is null if the list is null or contains a null or unknown id. It is binary rather
    than text because a slice of a document's ids may begin or end inside a multi-byte character.
    """
    codec_bc = _broadcast_codec(docs, ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_bc.value
        for id_lists in batches:
            for rows in arrays.slice_by_size(np.diff(id_lists.offsets), _CHUNK_SIZE):
                yield codec.decode(id_lists[rows])

    decoded = arrow_udf(decode_batches, "binary")(column(ids).cast("array<int>"))
    return docs.withColumn("decoded", decoded)


def encode_and_decode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    *,
    text: str = "text",
    packed: bool = False,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF.

    If ``packed``, the ``token_ids`` are little-endian unsigned 32-bit integers in one binary
    value, the format used by training data loaders. Each worker caches pre-tokens in about
    ``cache_bytes``; a smaller cache is slower but produces the same ids.
    """
    codec_bc = _broadcast_codec(docs, ranks, pattern, cache_bytes)

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_bc.value
        for id_lists in codec.encode(batches):
            fields = [
                _lists_to_binary(id_lists) if packed else id_lists,
                codec.decode(id_lists),
            ]
            yield pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return with_struct_fields(
        docs, arrow_udf(round_trip_batches, schema)(utf8_bytes(text))
    )


def _lists_to_binary(id_lists: pa.ListArray) -> pa.Array:
    offsets = 4 * id_lists.offsets.to_numpy()
    values = id_lists.values.to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def _broadcast_codec(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    cache_bytes: int = CACHE_BYTES,
) -> Broadcast:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
    if len(ranks) > MAX_TOKENS or not all(
        0 <= rank < MAX_TOKENS for rank in ranks.values()
    ):
        raise ValueError(f"ranks must lie from 0 to {MAX_TOKENS - 1}")
    configure_executors(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(
        _Codec(dict(ranks), pattern, cache_bytes)
    )
