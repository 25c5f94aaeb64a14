"""Align two tokenizations of a corpus for cross-tokenizer model distillation.

A is a byte-level tokenizer and B is a SentencePiece model. Two tokens are linked if their byte
ranges overlap, and a group is the span between consecutive token boundaries shared by A and B.
Counting linked id pairs across the corpus identifies the best matching B token for each A token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.batches import (
    split_batches_by_size,
    run_start_mask,
    concat_bytes,
    sizes_to_offsets,
    split_bytes,
)
from termloom.llm.staging import staged
from termloom.llm.token_spans import ByteLevelSpans, SentencePieceSpans, Tokens
from termloom.operators.lookup import Lookup
from termloom.runtime.arrow import map_rows, to_list_array
from termloom.runtime.sizing import broadcast_limit

_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
# `links` stores an A id and a B id per link, as uint16 or, for larger vocabularies, uint32.
# `overlaps` stores the length in bytes of the overlap between the two tokens.
_PACKED = ["links", "overlaps"]
_OVERLAP = np.dtype("<u2")
_ALIGNMENT_SCHEMA = " bigint, ".join(
    [*_COUNT_COLUMNS, "links binary, overlaps binary, groups string"]
)
# Working memory in array elements per byte of text or links. Gives batches of about 2 MB.
_CELLS_PER_BYTE = np.int64(8)
_REMEMBERED_BYTES = 40 << 20
_WORDS_PER_TEXT = 64
_PAIR_BYTES = 16
# Excludes the second-to-last bytes of multibyte whitespace and SentencePiece's whitespace marker.
_ENDS_NO_WIDE_SPACE = ~np.isin(np.arange(256), [0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2])


def _find_spaces_after_words(data: bytes) -> np.ndarray:
    """Return the offsets of spaces that are guaranteed to follow a non-whitespace character."""
    text = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(text[2:] == ord(" ")) + 2
    prev = text[spaces - 1]
    return spaces[
        (prev > ord(" ")) & ((prev < 0x80) | _ENDS_NO_WIDE_SPACE[text[spaces - 2]])
    ]


def _concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the `values` between each pair of consecutive offsets into one byte string."""
    data, bounds = concat_bytes(values)
    return split_bytes(data, bounds[offsets])


class _Aligner:
    """Aligns batches of texts, caching results per word when that does not change the tokens."""

    def __init__(self, definition: str, model: bytes):
        self._sides = ByteLevelSpans(definition), SentencePieceSpans(model)
        vocab_size = max(len(tokenizer.sizes) for tokenizer in self._sides)
        self._id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._labels = pa.array(
            [b"%c%d" % (sep, i) for i in range(vocab_size) for sep in b",;|"]
        )
        self._known = self._align_pieces(pa.array([b" a"]))
        self._uses = np.zeros(1, np.int64)

    def _groups(self, a: Tokens, b: Tokens, group_start_mask: np.ndarray) -> pa.Array:
        """Return delimiter-prefixed token ids, ordered by group with A tokens before B tokens."""
        a_is_first = group_start_mask[a.starts]
        b_is_first = group_start_mask[b.starts]
        sort_keys = np.concatenate(
            [2 * np.cumsum(a_is_first), 2 * np.cumsum(b_is_first) + 1]
        )
        label_idx = np.concatenate([3 * a.ids + a_is_first, 3 * b.ids + 2 * b_is_first])
        return self._labels.take(label_idx[np.argsort(sort_keys, kind="stable")])

    def _align_pieces(self, pieces: pa.Array) -> pa.RecordBatch:
        """Return one row per piece, with no tokens if either tokenizer fails to round-trip it."""
        data, bounds = concat_bytes(pieces)
        split_mask = ~np.isin(bounds, self._word_cuts(data), kind="table")
        split_mask[::_WORDS_PER_TEXT] = True
        (a, a_valid), (b, b_valid) = (
            tokenizer.locate(data, bounds[split_mask], bounds)
            for tokenizer in self._sides
        )
        a, b = a.within(a_valid & b_valid), b.within(a_valid & b_valid)

        a_is_start, b_is_start = np.zeros((2, len(data)), bool)
        a_is_start[a.starts] = b_is_start[b.starts] = True
        starts = np.flatnonzero(a_is_start | b_is_start)
        group_start_mask = a_is_start & b_is_start
        i = np.cumsum(a_is_start[starts]) - 1
        j = np.cumsum(b_is_start[starts]) - 1
        a_ends, b_ends = (
            t.starts + tokenizer.sizes[t.ids]
            for t, tokenizer in zip((a, b), self._sides)
        )
        overlaps = (np.minimum(a_ends[i], b_ends[j]) - starts).astype(_OVERLAP)
        links = np.column_stack([a.ids[i], b.ids[j]]).astype(self._id_type).ravel()

        start_arrays = a.starts, b.starts, np.flatnonzero(group_start_mask), starts
        offsets = [positions.searchsorted(bounds) for positions in start_arrays]
        columns = {
            name: np.diff(arr).astype(np.int32)
            for name, arr in zip(_COUNT_COLUMNS, offsets)
        }
        columns["links"] = split_bytes(links, offsets[-1] * 2 * links.itemsize)
        columns["overlaps"] = split_bytes(overlaps, offsets[-1] * overlaps.itemsize)
        columns["groups"] = _concat_by_offsets(
            self._groups(a, b, group_start_mask), offsets[0] + offsets[1]
        )
        return pa.record_batch({"piece": pieces, **columns})

    def _word_cuts(self, data: bytes) -> np.ndarray:
        return _find_spaces_after_words(
            data if all(tokenizer.by_word for tokenizer in self._sides) else b""
        )

    def _recall(self, pieces: pa.Array) -> pa.RecordBatch:
        """Look up alignments in an LFU cache, calling `_align_pieces` for cache misses."""
        encoded = pieces.dictionary_encode()
        matches = (
            pc.index_in(self._known["piece"], encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses] = len(self._known) + np.arange(len(misses))
            new_entries = self._align_pieces(encoded.dictionary.take(misses))
            self._known = pa.concat_batches([self._known, new_entries])
        cache_idx = cache_idx[encoded.indices.to_numpy()]
        aligned = self._known.drop_columns("piece").take(cache_idx)

        self._uses = np.pad(self._uses, (0, len(misses))) + np.bincount(
            cache_idx, None, len(self._known)
        )
        if (keep_ratio := _REMEMBERED_BYTES / self._known.nbytes) < 1:
            keep_idx = np.sort(
                np.argsort(-self._uses, kind="stable")[
                    : int(keep_ratio * len(self._uses))
                ]
            )
            self._known, self._uses = self._known.take(keep_idx), self._uses[keep_idx]
        # Arrow's memory pool would otherwise retain pages from every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return aligned

    def align(self, texts: pa.Array) -> list:
        """Return the `_ALIGNMENT_SCHEMA` columns. Each text must be null or start with a space."""
        data, bounds = concat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = is_boundary[self._word_cuts(data)] = True
        word_bounds = np.flatnonzero(is_boundary)
        words, offsets = self._recall(
            split_bytes(data, word_bounds)
        ), word_bounds.searchsorted(bounds)

        is_valid = np.diff(sizes_to_offsets(words["n_a"].to_numpy() == 0)[offsets]) == 0
        if not is_valid.all():
            sizes = np.diff(offsets)
            words, offsets = words.filter(is_valid.repeat(sizes)), sizes_to_offsets(
                sizes * is_valid
            )
        counts = [
            np.diff(sizes_to_offsets(words[name].to_numpy())[offsets])
            for name in _COUNT_COLUMNS
        ]
        *packed, groups = (
            _concat_by_offsets(words[name], offsets) for name in [*_PACKED, "groups"]
        )
        return [
            *counts,
            *packed,
            pc.binary_replace_slice(groups, 0, 1, b"").view(pa.string()),
        ]


def _make_cell_estimator(column: str) -> Callable[[pa.RecordBatch], np.ndarray]:
    return (
        lambda rows: pc.binary_length(rows[column]).fill_null(0).to_numpy()
        * _CELLS_PER_BYTE
    )


def align_tokens(
    documents: DataFrame, byte_level_file: str, sentencepiece_file: str
) -> DataFrame:
    """Map each (doc_id, text) to (doc_id, n_a, n_b, n_groups, n_links, links, overlaps, groups).

    Both tokenizers encode the full text with a leading space. Special tokens are neither added nor
    parsed. `groups` formats ids as `a1,a2|b1;a3|b2,b3`; `explode_links` unpacks the binary columns.

    A text has no tokens if it is null, empty, or fails a byte-exact round trip in either tokenizer.
    Rows are aligned independently, including duplicates and rows with null ids. Other columns are
    ignored, and empty input produces empty output. The files are only needed on the driver.
    """
    files = (
        Path(byte_level_file).read_text(encoding="utf-8"),
        Path(sentencepiece_file).read_bytes(),
    )
    broadcast = documents.sparkSession.sparkContext.broadcast({"files": files})

    def align_batch(rows: pa.RecordBatch) -> list:
        # Workers reuse broadcast values across tasks, which also preserves the aligner's cache.
        if "aligner" not in broadcast.value:
            broadcast.value["aligner"] = _Aligner(*broadcast.value["files"])
        return broadcast.value["aligner"].align(rows["text"])

    prefixed = F.concat(F.lit(" "), F.nullif("text", F.lit(""))).alias("text")
    return map_rows(
        documents.select("doc_id", prefixed),
        ["doc_id"],
        _ALIGNMENT_SCHEMA,
        align_batch,
        _make_cell_estimator("text"),
    )


def _unpack_links(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's distinct pair keys, each link's pair index and per-document link offsets."""
    data = concat_bytes(rows["links"])[0]
    offsets = sizes_to_offsets(rows["n_links"].to_numpy())
    link_bytes = len(data) // offsets[-1] if data else 4
    links = pa.array(np.frombuffer(data, f"<u{link_bytes}")).dictionary_encode()
    ids = links.dictionary.to_numpy().view(f"<u{link_bytes // 2}").astype(np.int64)
    return ids[::2] << 32 | ids[1::2], links.indices.to_numpy(), offsets


def _pair_key() -> Column:
    """Pack `a_id` and `b_id` into one 64-bit key, matching the encoding in `_unpack_links`."""
    return F.shiftleft("a_id", 32).bitwiseOR(F.col("b_id")).alias("pair")


def explode_links(aligned: DataFrame) -> DataFrame:
    """Return (doc_id, a_id, b_id, start, end): each link's byte overlap in space-prefixed text."""

    def unpack_batch(rows: pa.RecordBatch) -> list:
        (pairs, pair_idx, offsets), sizes = (
            _unpack_links(rows),
            rows["n_links"].to_numpy(),
        )
        overlaps = np.frombuffer(concat_bytes(rows["overlaps"])[0], _OVERLAP).astype(
            np.int64
        )
        ends = np.cumsum(overlaps) - sizes_to_offsets(overlaps)[offsets[:-1]].repeat(
            sizes
        )
        fields = [*np.divmod(pairs[pair_idx], 1 << 32), ends - overlaps, ends]
        entries = pa.StructArray.from_arrays(fields, ["a_id", "b_id", "start", "end"])
        return [to_list_array(entries, sizes)]

    schema = "listed array<struct<a_id bigint, b_id bigint, start bigint, end bigint>>"
    packed = aligned.select("doc_id", "n_links", *_PACKED)
    unpacked = map_rows(
        packed, ["doc_id"], schema, unpack_batch, _make_cell_estimator("links")
    )
    return unpacked.select("doc_id", F.inline("listed"))


def _count_pairs_per_document(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the distinct pair keys and parallel (document index, pair index, count) arrays."""
    pairs, pair_idx, offsets = _unpack_links(rows)
    keys = np.sort(np.arange(len(rows)).repeat(np.diff(offsets)) << 32 | pair_idx)
    run_starts = np.flatnonzero(run_start_mask(keys))
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    return pairs, keys >> 32, keys & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class LinkCounts:
    """Document frequencies of linked token id pairs, as (a_id, b_id, n_documents, is_best).

    `is_best` flags the most frequent B id for each A id, including ties.
    """

    table: DataFrame

    @classmethod
    def of(cls, aligned: DataFrame) -> LinkCounts:
        """Count documents per pair in the output of `align_tokens`, without deduplicating rows."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in split_batches_by_size(batches, "links"):
                pairs, _, pair_idx, _ = _count_pairs_per_document(rows)
                columns = *np.divmod(pairs, 1 << 32), np.bincount(pair_idx)
                yield pa.record_batch(list(columns), ["a_id", "b_id", "n"])

        links = aligned.select("n_links", "links")
        partial_counts = links.mapInArrow(
            count_partition, "a_id bigint, b_id bigint, n bigint"
        )
        counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("n").alias("n_documents")
        )
        max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
        return cls(
            staged(counts.withColumn("is_best", F.col("n_documents") == max_count))
        )

    def _scored_in_place(self, aligned: DataFrame, keep: list[str]) -> DataFrame:
        signed_count = F.when(F.col("is_best"), F.col("n_documents")).otherwise(
            -F.col("n_documents")
        )
        table = self.table.select(_pair_key(), signed_count).toArrow().sort_by("pair")
        broadcast = aligned.sparkSession.sparkContext.broadcast(
            [*map(np.array, table.columns)]
        )

        def score_batch(rows: pa.RecordBatch) -> list:
            (lookup_keys, counts), (pairs, pair_idx, offsets) = (
                broadcast.value,
                _unpack_links(rows),
            )
            counts = counts[lookup_keys.searchsorted(pairs)][pair_idx]
            return [
                np.diff(sizes_to_offsets(arr)[offsets])
                for arr in (counts > 0, np.abs(counts))
            ]

        return map_rows(
            aligned,
            keep,
            "n_best bigint, count_sum bigint",
            score_batch,
            _make_cell_estimator("links"),
        )

    def _scored_by_join(self, aligned: DataFrame, keep: list[str]) -> DataFrame:
        def count_pairs(rows: pa.RecordBatch) -> list:
            pairs, doc_idx, pair_idx, counts = _count_pairs_per_document(rows)
            entries = pa.StructArray.from_arrays(
                [pairs[pair_idx], counts], ["pair", "n"]
            )
            return [to_list_array(entries, np.bincount(doc_idx, minlength=len(rows)))]

        rows = aligned.select(F.struct(*keep).alias("row"), "n_links", "links")
        schema = "tally array<struct<pair bigint, n bigint>>"
        rows = map_rows(
            rows, ["row"], schema, count_pairs, _make_cell_estimator("links")
        )
        rows = staged(rows.withColumn("row_no", F.monotonically_increasing_id()))
        counts = Lookup(
            self.table.select(_pair_key(), "n_documents", "is_best"), ("pair",), False
        )
        weights = {
            "n_best": F.col("is_best").cast("int"),
            "count_sum": F.col("n_documents"),
        }
        scores = (
            counts.join(rows.select("row_no", F.inline("tally")), "inner")
            .groupBy("row_no")
            .agg(
                *(
                    F.sum(F.col("n") * weight).alias(name)
                    for name, weight in weights.items()
                )
            )
        )
        score_cols = (F.coalesce(name, F.lit(0)).alias(name) for name in weights)
        return rows.join(scores, "row_no", "left").select("row.*", *score_cols)

    def score(self, aligned: DataFrame) -> DataFrame:
        """Score rows already counted by `of`, replacing packed links with `n_best` and `count_sum`.

        `n_best` is the number of a document's links flagged `is_best`, and `count_sum` is the sum of
        `n_documents` over all its links. The counts are broadcast if they fit the broadcast limit.
        """
        keep = [name for name in aligned.columns if name not in _PACKED]
        if self.table.count() * _PAIR_BYTES < broadcast_limit(aligned.sparkSession):
            return self._scored_in_place(aligned, keep)
        return self._scored_by_join(aligned, keep)
