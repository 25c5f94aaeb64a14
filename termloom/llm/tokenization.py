"""Encode texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from termloom.llm.batches import (
    concat_bytes,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    split_bytes,
)

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 12 << 20
_PIECES_PER_TEXT, _TEXTS_PER_CALL = 64, 2000
# The second-to-last byte of every multi-byte whitespace character is one of these values.
_ENDS_NO_WIDE_SPACE = ~np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_SPACE, _MARK = 1, 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not folder:
        raise ValueError(f"name the folder of {name}, or set {TOKENIZER_DIR_VARIABLE}")
    return os.path.join(folder, name)


def splits_at_word_ends(definition: dict) -> bool:
    """Return whether text can be split at word ends without changing its tokenization."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    plain_added_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or not token["content"].isascii()
        or any(map(str.isspace, token["content"]))
        for token in definition["added_tokens"]
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and plain_added_tokens
    )


def _find_word_ends(data: bytes, punctuation: bytes) -> np.ndarray:
    """Return the byte offsets of unambiguous word ends.

    A word ends at a space or newline after a character known not to be whitespace, or at a
    `punctuation` byte after a letter.
    """
    table = bytes(
        _SPACE if byte in b" \n" else _MARK * (byte in punctuation)
        for byte in range(256)
    )
    byte_types = np.frombuffer(data.translate(table), np.uint8)
    text = np.frombuffer(data, np.uint8)
    offsets = np.flatnonzero(byte_types[2:] > 0) + 2
    prev = text[offsets - 1]
    after_non_space = (prev > 0x20) & (
        (prev < 0x80) | _ENDS_NO_WIDE_SPACE[text[offsets - 2]]
    )
    return offsets[
        np.where(byte_types[offsets] == _SPACE, after_non_space, _IS_LETTER[prev])
    ]


class Encoder:
    """Tokenizer wrapper that caches per-word encodings when doing so gives identical ids."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = splits_at_word_ends(json.loads(definition))
        added_token_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._marks = "".join(set(string.punctuation) - set(added_token_chars)).encode()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._sizes = np.empty(0, np.int64)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace") for text in batch],
                add_special_tokens=False,
            )
            sizes.extend(map(len, encodings))
            ids.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.uint32)
            )
        return np.concatenate(ids), np.array(sizes, np.int64)

    def _encode_joined(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments like `_encode_each`, but with fewer tokenizer calls.

        Adjacent segments are concatenated where the tokenizer would split them again. Token byte
        lengths are then used to recover the segment boundaries.
        """
        data, bounds = concat_bytes(segments)
        needs_split = ~np.isin(bounds, _find_word_ends(data, self._marks), kind="table")
        needs_split[::_PIECES_PER_TEXT] = True
        ids, _ = self._encode_each(split_bytes(data, bounds[needs_split]))
        token_bounds = sizes_to_offsets(self._token_bytes[ids])
        if token_bounds[-1] != len(data):
            # Invalid UTF-8 bytes became longer replacement characters, so offsets no longer match.
            return self._encode_each(segments)
        return ids, np.diff(np.searchsorted(token_bounds, bounds))

    def _encode_pieces(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, segments]).dictionary_encode()
        new_ids, new_sizes = self._encode_joined(encoded.dictionary[n_cached:])
        ids = np.concatenate([self._ids, new_ids])
        sizes = np.concatenate([self._sizes, new_sizes])
        offsets = sizes_to_offsets(sizes)

        cumulative_bytes = np.cumsum(pc.binary_length(encoded.dictionary).to_numpy())
        n_to_cache = np.searchsorted(cumulative_bytes, _REMEMBERED_BYTES)
        self._pieces = encoded.dictionary[:n_to_cache]
        self._ids, self._sizes = ids[: offsets[n_to_cache]], sizes[:n_to_cache]

        indices = encoded.indices.to_numpy()[n_cached:]
        sizes = sizes[indices]
        return ids[concat_ranges(offsets[indices], sizes)], sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Null texts are treated as empty."""
        data, bounds = concat_bytes(texts)
        if not self._by_word:
            ids, sizes = self._encode_each(split_bytes(data, bounds))
            return ids, sizes_to_offsets(sizes)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = is_boundary[_find_word_ends(data, self._marks)] = True
        segment_bounds = np.flatnonzero(is_boundary)
        ids, sizes = self._encode_pieces(split_bytes(data, segment_bounds))
        return ids, sizes_to_offsets(sizes)[np.searchsorted(segment_bounds, bounds)]


def tokenize(
    documents: DataFrame, tokenizer_file: str, end_id: int
) -> tuple[DataFrame, np.dtype]:
    """Return (doc_id, n_tokens, ids) per document, and the integer dtype packed into `ids`.

    Each text is encoded in full without adding special tokens, then `end_id` is appended. The
    tokenizer file only needs to exist on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode(texts: pa.Array) -> list:
        # Workers retain broadcast values, so the encoder's word cache is reused across tasks.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        # Deduplicate within the batch, since a data mix repeats documents in adjacent rows.
        distinct = texts.dictionary_encode(null_encoding="encode")
        ids, offsets = broadcast_state.value["encoder"].encode(distinct.dictionary)
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        packed = split_bytes(ids, sizes_to_offsets(sizes) * id_type.itemsize)
        return [column.take(distinct.indices) for column in (pa.array(sizes), packed)]

    texts = documents.select("doc_id", "text")
    return map_texts(texts, ["doc_id"], "n_tokens bigint, ids binary", encode), id_type
