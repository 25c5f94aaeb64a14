"""Compute exact token byte ranges for byte-level and SentencePiece tokenizers.

Both libraries report character spans, which are imprecise when a multi-byte character is split
across tokens: each token spans the whole character, or has an empty span if it is a byte fallback.
Reported start offsets are therefore only used at unambiguous token boundaries. The offsets in
between are derived from each token's decoded byte length.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termloom.llm.batches import sizes_to_offsets, concat_ranges
from termloom.llm.tokenization import splits_at_word_ends

Encoded = tuple[list[int], list[tuple[int, int]]]

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Detects the common normalisations: case folding, Unicode compatibility and whitespace cleanup.
_NORMALISATION_PROBE = (
    "  A\t\N{LATIN SMALL LIGATURE FI} e\N{COMBINING ACUTE ACCENT}\xe9  "
)


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points from 256 up to non-visible bytes. Visible Latin-1 needs no mapping."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(remapped, 256))


@dataclass(frozen=True)
class Tokens:
    """Flattened token arrays for a batch of text segments."""

    ids: np.ndarray
    starts: np.ndarray  # byte offset of each token in the concatenated segments
    pieces: np.ndarray  # segment index of each token

    def within(self, segment_mask: np.ndarray) -> Tokens:
        token_mask = segment_mask[self.pieces]
        return Tokens(
            self.ids[token_mask], self.starts[token_mask], self.pieces[token_mask]
        )


class SpanTokenizer(ABC):
    """Base class for tokenizers that report byte spans. Input texts must start with a space.

    `by_word` is true if splitting the text before a space that follows a word, and tokenizing the
    parts independently, gives the same tokens.
    """

    by_word: bool
    _added_characters = 0

    def __init__(self, token_bytes: Iterable[bytes]):
        token_bytes = list(token_bytes)
        self.sizes = np.array([*map(len, token_bytes)])
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)

    @abstractmethod
    def _encode(self, texts: Iterable[str]) -> Iterator[Encoded]:
        """Yield each text's token ids and character spans as reported by the library."""

    def _character_spans(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Return token ids, text indices and half-open character spans in the concatenated text."""
        ids = [np.empty(0, np.int64)]
        spans = [np.empty(0, np.int64)]
        for token_ids, offsets in self._encode(texts):
            ids.append(np.fromiter(token_ids, np.int64, len(token_ids)))
            spans.append(
                np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(token_ids))
            )
        text_indices = np.arange(len(texts)).repeat([*map(len, ids[1:])])
        shifts = (
            sizes_to_offsets([*map(len, texts)])[text_indices] + self._added_characters
        )
        return (
            np.concatenate(ids),
            text_indices,
            *(np.concatenate(spans).reshape(-1, 2).T + shifts),
        )

    def locate(
        self, data: bytes, bounds: np.ndarray, segment_bounds: np.ndarray
    ) -> tuple[Tokens, np.ndarray]:
        """Tokenize the texts delimited by `bounds` and subdivided by `segment_bounds`.

        Return the tokens and a mask of the segments whose tokens decode to the original bytes.
        """
        # Replace each invalid UTF-8 byte with a single question mark to preserve offsets.
        texts = [
            data[a:b].decode(errors="surrogateescape")
            for a, b in zip(bounds, bounds[1:])
        ]
        cleaned = [text.encode(errors="replace") for text in texts]
        ids, text_indices, span_starts, span_ends = self._character_spans(
            [*map(bytes.decode, cleaned)]
        )
        char_to_byte = np.flatnonzero(
            np.frombuffer(b"".join([*cleaned, b" "]), np.uint8) >> 6 != 2
        )

        is_text_start = np.diff(text_indices, prepend=-1) > 0
        is_boundary = is_text_start.copy()
        is_boundary[1:] |= (span_starts[:-1] < span_ends[:-1]) & (
            span_ends[:-1] <= span_starts[1:]
        )
        approx_starts = np.where(
            is_text_start, bounds[text_indices], char_to_byte[span_starts]
        )
        sizes = self.sizes[ids]
        offsets = sizes_to_offsets(sizes)[:-1]
        starts = (
            offsets + (approx_starts - offsets)[is_boundary][np.cumsum(is_boundary) - 1]
        )
        starts = np.minimum(starts, bounds[text_indices + 1] - 1)

        segments = segment_bounds.searchsorted(starts, "right") - 1
        decoded = self._bytes[concat_ranges(sizes_to_offsets(self.sizes)[ids], sizes)]
        original = np.frombuffer(data, np.uint8).take(
            concat_ranges(starts, sizes), mode="clip"
        )
        lossless = np.bincount(segments, sizes, len(segment_bounds) - 1) == np.diff(
            segment_bounds
        )
        lossless[segments.repeat(sizes)[decoded != original]] = False
        return Tokens(ids, starts, segments), lossless


class ByteLevelSpans(SpanTokenizer):
    """Span tokenizer for a byte-level `tokenizers` definition. Encodes special tokens as text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Disable the post-processor, which would trim spaces from the spans.
        config = json.loads(definition) | dict.fromkeys(
            ["truncation", "padding", "post_processor"]
        )
        self._tokenizer = tokenizer = Tokenizer.from_str(json.dumps(config))
        tokenizer.encode_special_tokens = True
        self.by_word = splits_at_word_ends(config)
        alphabet = _byte_level_alphabet()
        ids = range(max(tokenizer.get_vocab().values()) + 1)
        tokens = ((tokenizer.id_to_token(i) or "").translate(alphabet) for i in ids)
        super().__init__(token.encode("latin-1", "replace") for token in tokens)

    def _encode(self, texts: Iterable[str]) -> Iterator[Encoded]:
        for text in texts:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            yield encoding.ids, encoding.offsets


class SentencePieceSpans(SpanTokenizer):
    """Span tokenizer for a serialized SentencePiece model, which adds its own leading space."""

    _added_characters = 1

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        is_lossless = (
            processor.decode(processor.encode(_NORMALISATION_PROBE))
            == _NORMALISATION_PROBE
        )
        has_multiword_pieces = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        self.by_word = is_lossless and not has_multiword_pieces
        super().__init__(
            bytes.fromhex(piece[3:5]) if processor.is_byte(i) else piece.encode()
            for i, piece in enumerate(
                piece.replace(_SPACE_MARK, " ") for piece in pieces
            )
        )

    def _encode(self, texts: Iterable[str]) -> Iterator[Encoded]:
        for text in texts:
            encoding = self._processor.encode(text[1:], return_type="offset_mapping")
            yield encoding["ids"], encoding["offsets"]
