"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards of a few megabytes, builds a word-level FM-index for one
shard at a time and queries it with every benchmark block. A hash prefilter with no false negatives
skips most phrases that do not occur in the shard. The corpus is never copied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import split_batches_by_size, sizes_to_offsets, concat_ranges
from termloom.llm.columns import DIGEST, digest, let, row_struct
from termloom.llm.fm_index import FMIndex
from termloom.llm.staging import build_sparse_lookup, staged
from termloom.llm.words import NOT_ALPHANUMERIC, Words
from termloom.runtime.arrow import lengths, to_list_array

_SPAN_FIELDS = ["start_word", "end_word", "start_byte", "end_byte"]
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name} bigint' for name in _SPAN_FIELDS)}>>"
_FINDINGS_SCHEMA = f"n_words bigint, spans {_SPANS_SCHEMA}, item_ids array<string>"
# Symbol 0 terminates a shard and symbol 1 a document, so matches cannot cross either boundary.
_DOCUMENT_END, _FIRST_WORD = 1, 2
_ITEM_OVERHEAD_BYTES = 32
_TAIL_WORDS = 4
_FILTER_BITS = 25
_MULTIPLIER = np.uint32(0x9E3779B1)


def _tail_hashes(words: Words) -> np.ndarray:
    """Return a rolling hash of the `_TAIL_WORDS` words ending at each position."""
    digests = map(
        xxhash.xxh32_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)
    )
    hashes = word_hashes = np.fromiter(digests, np.uint32, len(words.vocabulary))[
        words.ids
    ]
    for _ in range(_TAIL_WORDS - 1):
        hashes = np.roll(hashes, 1) * _MULTIPLIER + word_hashes
    return hashes


@dataclass(frozen=True)
class _BenchmarkItems:
    """A block of tokenized benchmark items, stored as concatenated word ids with offsets."""

    vocabulary: pa.Array
    words: np.ndarray
    tails: np.ndarray
    offsets: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _BenchmarkItems:
        words = Words.of(batch["text"], NOT_ALPHANUMERIC)
        item_ids = pa.concat_arrays([batch["item_id"]])
        return cls(
            words.vocabulary, words.ids, _tail_hashes(words), words.offsets, item_ids
        )


@dataclass(frozen=True)
class _BenchmarkPhrases:
    """Word n-grams from benchmark items, stored as ranges into `words`."""

    words: pa.DictionaryArray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray  # Index into `item_ids` for each phrase
    item_ids: pa.Array

    @classmethod
    def possible(
        cls, items: _BenchmarkItems, window: int, prefilter: np.ndarray
    ) -> _BenchmarkPhrases:
        """Return the candidate phrases that the shard's tail-hash `prefilter` cannot rule out."""
        counts = np.diff(items.offsets)
        widths = np.minimum(counts, window)
        too_short = (widths < _TAIL_WORDS).repeat(counts)
        ends = (
            np.flatnonzero(prefilter[items.tails >> 32 - _FILTER_BITS] | too_short) + 1
        )
        item_idx = items.offsets.searchsorted(ends) - 1
        in_bounds = ends - items.offsets[item_idx] >= widths[item_idx]
        ends, item_idx, lengths = (
            ends[in_bounds],
            item_idx[in_bounds],
            widths[item_idx[in_bounds]],
        )
        encoded = pa.array(
            items.words[concat_ranges(ends - lengths, lengths)]
        ).dictionary_encode()
        words = pa.DictionaryArray.from_arrays(
            encoded.indices, items.vocabulary.take(encoded.dictionary)
        )
        return cls(words, np.cumsum(lengths), lengths, item_idx, items.item_ids)


def _find_occurrences(
    words: Words, index: FMIndex, phrases: _BenchmarkPhrases
) -> tuple:
    """Return each match's start word and length, and each matched item's text index and id."""
    n_texts = len(words.counts)
    dict_idx = (
        pc.index_in(words.vocabulary, phrases.words.dictionary).fill_null(-1).to_numpy()
    )
    symbols = np.full(len(phrases.words.dictionary), -1)
    symbols[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0) + _FIRST_WORD
    low, high = index.search(
        symbols[phrases.words.indices.to_numpy()], phrases.ends, phrases.lengths
    )

    # Identical phrases from different items share a row range; deduplicate to locate each once.
    matched = np.flatnonzero(low < high)
    (low, high, widths), inverse, n_items = np.unique(
        np.stack([low, high, phrases.lengths])[:, matched],
        axis=1,
        return_inverse=True,
        return_counts=True,
    )
    positions = index.locate(concat_ranges(low, high - low))
    phrase_idx = np.repeat(np.arange(len(low)), high - low)
    text_idx = (
        np.searchsorted(words.offsets + np.arange(n_texts + 1), positions, "right") - 1
    )

    hit_text, hit_phrase = np.unique(np.stack([text_idx, phrase_idx]), axis=1)
    items = phrases.items[matched[np.argsort(inverse.ravel())]]
    items = items[
        concat_ranges(sizes_to_offsets(n_items)[hit_phrase], n_items[hit_phrase])
    ]
    hit_text, items = np.unique(
        np.stack([hit_text.repeat(n_items[hit_phrase]), items]), axis=1
    )
    return (
        positions - text_idx,
        widths[phrase_idx],
        hit_text,
        phrases.item_ids.take(items),
    )


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Merge overlapping or adjacent spans and return them sorted within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    is_start = np.ones(len(starts) + 1, bool)
    is_start[1:-1] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = starts[is_start[:-1]]
    ends = ends[is_start[1:]]
    text_idx = text_idx[is_start[:-1]]
    word_offsets = words.offsets[text_idx]
    byte_offsets = words.text_starts[text_idx]
    fields = [
        starts - word_offsets,
        ends - word_offsets,
        words.starts[starts] - byte_offsets,
        words.ends[ends - 1] - byte_offsets,
    ]
    spans = pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    return to_list_array(spans, np.bincount(text_idx, minlength=len(words.counts)))


def _search_shard(
    texts: pa.Array,
    prior_spans: pa.Array,
    blocks: Sequence[_BenchmarkItems],
    window: int,
) -> pa.Array:
    words = Words.of(texts, NOT_ALPHANUMERIC)
    index = FMIndex(
        np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
    )
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[_tail_hashes(words) >> 32 - _FILTER_BITS] = True
    matches = (
        _find_occurrences(
            words, index, _BenchmarkPhrases.possible(block, window, prefilter)
        )
        for block in blocks
    )
    *match_arrays, item_ids = zip(*matches)
    starts, widths, hit_text = map(np.concatenate, match_arrays)

    offsets = words.offsets[:-1].repeat(lengths(prior_spans))
    flat_spans = prior_spans.flatten()
    spans = _merge_spans(
        words,
        np.concatenate([starts, offsets + flat_spans.field("start_word").to_numpy()]),
        np.concatenate(
            [starts + widths, offsets + flat_spans.field("end_word").to_numpy()]
        ),
    )
    item_ids = pa.concat_arrays(item_ids).take(np.argsort(hit_text))
    item_ids = to_list_array(item_ids, np.bincount(hit_text, minlength=len(texts)))
    fields = {"n_words": words.counts, "spans": spans, "item_ids": item_ids}
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _search(findings: DataFrame, blocks: Broadcast, window: int) -> DataFrame:
    def search(texts: pa.Array, spans: pa.Array) -> pa.Array:
        shards = split_batches_by_size(
            [pa.record_batch({"text": texts, "spans": spans})], "text"
        )
        return pa.concat_arrays(
            [_search_shard(*s.columns, blocks.value, window) for s in shards]
        )

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and index twice.
    result = F.arrow_udf(search, _FINDINGS_SCHEMA).asNondeterministic()(
        "row.text", "spans"
    )
    item_ids = F.array_union(F.coalesce("item_ids", F.array()), "found.item_ids")
    sorted_ids = F.array_sort(F.array_compact(item_ids)).alias("item_ids")
    return findings.withColumn("found", result).select(
        "row", "found.n_words", "found.spans", sorted_ids
    )


def _broadcast_blocks(items: DataFrame) -> Broadcast:
    table = items.toArrow().combine_chunks()
    batches = [*split_batches_by_size(table.to_batches(), "text")] or [
        pa.record_batch([[], []], table.schema)
    ]
    return items.sparkSession.sparkContext.broadcast(
        [*map(_BenchmarkItems.of, batches)]
    )


def _find_matches(findings: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Materialize the spans and item ids of texts matching any of `items`, keyed by text digest."""
    blocks = _broadcast_blocks(items)
    contaminated = _search(findings, blocks, window).filter(F.size("spans") > 0)
    matches = staged(
        contaminated.select(*digest("row.text"), "spans", "item_ids").distinct()
    )
    blocks.destroy()
    return matches


def _split_benchmark(benchmark: DataFrame, pass_bytes: int) -> Iterator[DataFrame]:
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_passes = total_bytes // pass_bytes + 1
    for pass_idx in range(n_passes):
        in_pass = F.pmod(F.xxhash64("item_id", "text"), n_passes) == pass_idx
        yield items.filter(in_pass & F.col("text").isNotNull())


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    pass_bytes: int = 64 << 20,
) -> DataFrame:
    """Search each document's `text` for phrases from `benchmark` (item_id, text).

    A phrase is an n-gram of `window` words from an item, or the entire item if it is shorter. Text
    is split into words on non-alphanumeric ASCII characters, and A-Z is lowercased.

    Returns one row per document with these columns:
        row: A struct of all input columns.
        n_words: The document's word count.
        spans: The merged matches, as half-open word and UTF-8 byte ranges.
        item_ids: The distinct ids of the matched items, as sorted strings.

    Null and empty texts have no words. Duplicate documents are each searched. An item with a null
    id contributes to `spans` but not to `item_ids`. An empty benchmark produces no matches, and an
    empty corpus produces no rows.

    Each task holds at most about `pass_bytes` of the benchmark and indexes each shard once per
    pass. A larger benchmark requires additional passes, which materialize only their matches.
    """
    findings = documents.select(
        row_struct(),
        F.array().cast(_SPANS_SCHEMA).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    *prior_passes, last_pass = _split_benchmark(benchmark, pass_bytes)
    if matches := [_find_matches(findings, items, window) for items in prior_passes]:
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("spans", "item_ids")
        )
        merged = reduce(DataFrame.union, matches).groupBy(*DIGEST).agg(*agg_exprs)
        findings = build_sparse_lookup(merged, *DIGEST).join(
            findings.select("row", *digest("row.text"))
        )
    return _search(findings, _broadcast_blocks(last_pass), window)


def count_contaminated_words(spans: Column | str = "spans") -> Column:
    """Return the total number of words covered by `spans`."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda acc, span: acc + span.end_word - span.start_word
    )


def drop_contaminated(findings: DataFrame) -> DataFrame:
    """Return the documents with no `find_contamination` matches, with their original columns."""
    return findings.filter(F.size("spans") == 0).select("row.*")


def redact_contamination(findings: DataFrame, marker: str = "\n") -> DataFrame:
    """Replace each contaminated span with `marker`. Clean and null texts are returned unchanged."""

    def redact_spans(data: Column) -> Column:
        starts = F.array_prepend(F.col("spans.end_byte").cast("array<int>"), 0)
        ends = F.array_append(
            F.col("spans.start_byte").cast("array<int>"), F.length(data)
        )
        parts = F.zip_with(
            starts, ends, lambda a, b: F.substr(data, a + 1, b - a).cast("string")
        )
        return F.array_join(parts, marker)

    text = F.col("row.text")
    redacted = F.when(
        F.size("spans") > 0, let(text.cast("binary"), redact_spans)
    ).otherwise(text)
    return findings.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")
