"""Vectorized sentence splitting and word hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyframe.llm import arrays

# Byte lengths of the prefixes used as stems, so inflected forms of a word share features.
STEM_BYTES = (4, 5, 6)

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Sentences(NamedTuple):
    """A batch of sentences, each with the index of its source text."""

    texts: pa.Array
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts at newlines and at whitespace that follows a sentence terminator."""
        data, offsets = arrays.get_bytes_and_offsets(texts)
        whitespace = np.flatnonzero(data <= ord(" "))
        ends = (
            whitespace[
                (data[whitespace] == ord("\n"))
                | _IS_SENTENCE_TERMINATOR[data[whitespace - 1]]
            ]
            + 1
        )
        bounds = np.sort(np.concatenate([offsets, ends]))
        bounds = bounds[arrays.is_run_start(bounds)]
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        sentences = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)
        return cls(sentences, np.searchsorted(offsets, bounds[:-1], "right") - 1)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and 64-bit hash of every lowercased word and stem."""
        data, bounds = arrays.get_bytes_and_offsets(pc.utf8_lower(self.texts))
        in_word = np.append(_letter_mask(data), False)
        is_continuation = in_word & np.roll(in_word, 1)
        is_continuation[bounds] = False
        starts = np.flatnonzero(in_word & ~is_continuation)
        lengths = np.flatnonzero(in_word & ~np.roll(is_continuation, -1)) + 1 - starts
        sentence_ids = np.repeat(
            np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds))
        )

        byte_windows = arrays.sliding_byte_windows(data)
        mask = _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        tail_offsets = np.maximum(lengths - 8, 0)
        head, middle, tail = (
            byte_windows[starts + offset] & mask
            for offset in (0, tail_offsets // 2, tail_offsets)
        )
        feature_groups = [
            (
                sentence_ids,
                arrays.hash_rows(head, middle, tail, lengths.astype(np.uint64)),
            )
        ]
        for stem_length in STEM_BYTES:
            has_stem = lengths >= stem_length
            feature_groups.append(
                (
                    sentence_ids[has_stem],
                    arrays.hash_rows(head[has_stem] & _PREFIX_BYTE_MASKS[stem_length]),
                )
            )
        feature_sentence_ids, hashes = map(np.concatenate, zip(*feature_groups))
        return feature_sentence_ids, hashes.view(np.int64)


def _letter_mask(data: np.ndarray) -> np.ndarray:
    """Flag all bytes but non-alphanumeric ASCII, U+0080-U+00BF, U+2000-U+203F and U+3000-U+303F."""
    is_letter = _IS_LETTER[data]
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data >> 1 == 0xE2 >> 1)
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    is_letter[
        np.concatenate(
            [
                two_byte_starts,
                two_byte_starts + 1,
                three_byte_starts,
                three_byte_starts + 1,
                three_byte_starts + 2,
            ]
        )
    ] = False
    return is_letter
