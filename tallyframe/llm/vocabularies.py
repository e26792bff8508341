"""Load the vocabularies of published tokenizers."""

import base64
import math
import os
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class UnigramModel:
    """Log-probabilities of pieces, and whether unknown characters use byte fallback."""

    scores: dict[str, float]
    byte_fallback: bool


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the driver-local path of a file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, with one base64 token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def read_unigram_model(path: Path | str) -> UnigramModel:
    """Read a SentencePiece model's non-special pieces, replacing its space marker with a space.

    Unigram scores are used unchanged. BPE scores only encode the merge order, by descending
    frequency, so those pieces are assigned probabilities by Zipf's law in that order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in ids
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        ranked = sorted(scores, key=scores.get, reverse=True)
        total = math.fsum(1 / rank for rank in range(1, len(ranked) + 1))
        scores = {
            piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)
        }
    return UnigramModel(scores, any(map(model.is_byte, ids)))
