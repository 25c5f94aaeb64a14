"""Vectorized word splitting for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from termloom.llm.batches import concat_bytes, sizes_to_offsets, split_bytes

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words for a batch of texts, with ASCII letters lowercased."""

    vocabulary: pa.Array  # distinct words, as UTF-8 bytes
    ids: np.ndarray  # vocabulary index of each word
    starts: np.ndarray  # start byte offset of each word in the concatenated texts
    ends: np.ndarray  # end byte offset of each word (exclusive)
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    text_starts: np.ndarray  # start byte offset of each text

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split texts on the given ASCII separators. Null texts produce no words."""
        data, bounds = concat_bytes(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[bounds] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        words = split_bytes(
            data.translate(_LOWER_CASE, separators), sizes_to_offsets(ends - starts)
        )
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(starts, bounds)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            ends,
            offsets,
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)
