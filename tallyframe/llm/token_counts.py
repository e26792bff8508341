"""Count the tokens of a unigram tokenizer (Kudo, 2018) without materialising them.

A pre-token's most likely segmentation is found from Viterbi forward scores: the best score for each
of its prefixes. A prefix's score doesn't depend on what follows, so each task inserts its distinct
pre-tokens into a trie and scores each shared prefix only once.
"""

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyframe.llm.rows import utf8_bytes
from tallyframe.llm.tasks import configure_executors
from tallyframe.llm.vocabularies import UnigramModel

MAX_PIECES = 2**20
MAX_TRIE_NODES = 600_000

_PRE_TOKEN = re.compile(" +[^ ]*")
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
# Larger than any code point, and odd, to avoid hash collisions between different nodes' edges.
_EDGE_STRIDE = 0x1E3779


class _PieceSuffixIndex(dict):
    """Maps a prefix's tail to the pieces ending there and the longest suffix a piece can extend.

    Pieces are ``(length, score, token count)`` tuples, ordered longest first.
    """

    def __init__(self, model: UnigramModel):
        self._model = model
        self._beginnings = {
            piece[:end] for piece in model.scores for end in range(len(piece))
        }
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY

    def __missing__(self, tail: str) -> tuple[list[tuple[int, float, int]], str]:
        scores = self._model.scores
        suffixes = [tail[start:] for start in range(len(tail))]
        pieces = [
            (len(suffix), scores[suffix], 1) for suffix in suffixes if suffix in scores
        ]
        if tail[-1] not in scores:
            token_count = len(tail[-1].encode()) if self._model.byte_fallback else 1
            pieces.append((1, self._unknown_score, token_count))
        entry = self[tail] = pieces, next(
            filter(self._beginnings.__contains__, suffixes), ""
        )
        return entry


class PrefixTrie(dict):
    """Maps a pre-token to its token count, inserting it into the trie on first lookup.

    Each node stores its prefix's forward score and the token count of its best segmentation. The
    trie is reset once it exceeds ``max_nodes``, which does not affect the counts.
    """

    def __init__(self, model: UnigramModel, max_nodes: int = MAX_TRIE_NODES):
        self._endings = _PieceSuffixIndex(model)
        self._max_nodes = max_nodes
        self._reset()

    @property
    def nodes(self) -> int:
        """The number of prefixes scored so far, including the empty one."""
        return len(self._scores)

    def count(self, text: str) -> int:
        """Count the tokens in ``text``, treating the first word as if preceded by a space."""
        return sum(map(self.__getitem__, _PRE_TOKEN.findall(f" {text}"))) if text else 0

    def __missing__(self, pre_token: str) -> int:
        if self.nodes > self._max_nodes:
            self._reset()
        children = self._children
        scores = self._scores
        token_counts = self._tokens
        tails = self._tails
        node, path = 0, [0]
        for character in pre_token:
            parent = node
            edge = node * _EDGE_STRIDE + ord(character)
            if not (node := children.get(edge)):
                pieces, tail = self._endings[tails[parent] + character]
                best_score, best_count = float("-inf"), 0
                for length, piece_score, piece_tokens in pieces:
                    start_node = path[-length]
                    if (score := scores[start_node] + piece_score) > best_score:
                        best_score = score
                        best_count = token_counts[start_node] + piece_tokens
                node = children[edge] = len(tails)
                scores.append(best_score)
                token_counts.append(best_count)
                tails.append(tail)
            path.append(node)
        terminal_count = self[pre_token] = token_counts[node]
        return terminal_count

    def _reset(self) -> None:
        self.clear()
        self._endings.clear()
        self._children: dict[int, int] = {}
        self._scores, self._tokens, self._tails = (
            array("d", [0.0]),
            array("q", [0]),
            [""],
        )


def count_tokens(
    docs: DataFrame, model: UnigramModel, *, text: str = "text", count: str = "n_tokens"
) -> DataFrame:
    """Add or replace the ``count`` column with each full text's token count, without a shuffle.

    A pre-token is a run of spaces plus everything up to the next space; the text is not normalised.
    Ties between segmentations are broken in favour of the longer last piece. An out-of-vocabulary
    character counts as one token, or one per byte if the model uses byte fallback.

    Null or empty text has zero tokens, and invalid UTF-8 bytes count as U+FFFD. Rows are processed
    independently, so duplicate rows are preserved and empty input returns an empty result.
    """
    if not 0 < len(model.scores) <= MAX_PIECES:
        raise ValueError(f"a model must have from 1 to {MAX_PIECES} pieces")
    configure_executors(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PrefixTrie(broadcast_model.value)
        for texts in batches:
            counts = [
                trie.count(value.as_py().decode(errors="replace")) for value in texts
            ]
            yield pa.array(counts, pa.int64())

    return docs.withColumn(count, arrow_udf(count_batches, "bigint")(utf8_bytes(text)))
