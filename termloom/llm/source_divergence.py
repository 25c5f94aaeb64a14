"""Measure how much term distributions differ between the sources of each language.

A term's probability in a source depends only on its count, so each source stores one bitmap of
term ids per count. For two sources, the population count of the AND of two bitmaps is the number of
terms with that pair of probabilities, and the divergence is evaluated once for all of them.
Terms absent from a source are the complement of its bitmaps and are never stored.

Probabilities are integers scaled by 1e9, so results are exact and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.batches import split_batches_by_size, run_start_mask
from termloom.llm.staging import build_lookup, staged
from termloom.llm.words import NOT_LETTERS, Words
from termloom.operators.lookup import Lookup
from termloom.operators.ranking import top_rows_per_group
from termloom.runtime.partitioning import shuffle_width

SCALE = 1_000_000_000
SMOOTHING = 2

_GROUP_KEYS = ["lang", "source"]
_SHARDS_PER_TASK = 4
# Each UDF call compares two bands of ~_BAND_SOURCES sources over _BLOCK_WORDS 64-bit bitmap words.
_BAND_SOURCES, _BLOCK_WORDS = 32, 256
_PAIRS_SCHEMA = "lang string, source string, other string, value bigint"


def _count_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return (lang, source, term, n, n_documents) for each group and term in a batch."""
    words = Words.of(rows["text"], NOT_LETTERS)
    n_texts = len(rows)
    lang, source = (
        rows[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
    )
    group_ids = lang.astype(np.int64) * n_texts + source
    order = np.argsort(group_ids)
    keys = np.sort(
        words.ids.astype(np.int64) * n_texts + np.argsort(order).repeat(words.counts)
    )
    term_ids = keys // n_texts
    text_idx = order[keys % n_texts]
    run_starts = np.flatnonzero(
        run_start_mask(term_ids) | run_start_mask(group_ids[text_idx])
    )
    return pa.record_batch(
        {
            **{name: rows[name].take(text_idx[run_starts]) for name in _GROUP_KEYS},
            "term": words.vocabulary.take(term_ids[run_starts]),
            "n": np.diff(run_starts, append=len(keys)),
            "n_documents": np.add.reduceat(
                run_start_mask(keys), run_starts, dtype=np.int64
            ),
        }
    )


def _count_frequent_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Return (lang, source, term, n, lang_n, shard, place), where `place` is a per-shard term id.

    Batches are pre-aggregated before the single shuffle, so common terms do not skew their shards.
    Ids are assigned in frequency order, so each bitmap word covers few distinct counts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_count_batch, split_batches_by_size(batches, "text"))

    schema = "lang string, source string, term binary, n bigint, n_documents bigint"
    n_partitions = shuffle_width(documents.sparkSession)
    term_window = Window.partitionBy("shard", "lang", "term")
    frequency_window = Window.partitionBy("shard", "lang").orderBy(
        F.desc("lang_n"), "term"
    )
    return (
        documents.mapInArrow(count_partition, schema)
        .withColumn(
            "shard", F.pmod(F.xxhash64("term"), _SHARDS_PER_TASK * n_partitions)
        )
        .repartition(n_partitions, "shard")
        .groupBy("shard", *_GROUP_KEYS, "term")
        .agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))
        .withColumn("lang_n", F.sum("n").over(term_window))
        .withColumn("held", F.sum("n_documents").over(term_window))
        .filter(F.col("held") >= min_documents)
        .withColumn("place", F.dense_rank().over(frequency_window) - 1)
        .select(
            *_GROUP_KEYS, F.col("term").cast("string"), "n", "lang_n", "shard", "place"
        )
    )


def _probability(count: Column, mass_col: str) -> Column:
    """Return the smoothed probability, using decimals as counts above 9e9 would overflow int64."""
    scaled = (count + SMOOTHING).cast("decimal(20, 0)") * SCALE
    return 1 + F.call_function("div", scaled, F.greatest(mass_col, F.lit(1)))


def _with_zero_levels(rows: pa.Table, source: np.ndarray) -> list[np.ndarray]:
    """Return (word, source, bits, p) arrays, expanding null `bits` into zero-count bitmaps."""
    has_bits = rows["bits"].is_valid().to_numpy(zero_copy_only=False)
    word, bits, p, size = (
        rows[c].fill_null(0).to_numpy() for c in ("word", "bits", "p", "size")
    )
    term_mask = np.arange(64 * -(-size.max() // 64)) < size.max()
    absent = np.tile(
        np.packbits(term_mask, bitorder="little").view("<i8"), (source.max() + 1, 1)
    )
    np.bitwise_xor.at(absent, (source[has_bits], word[has_bits]), bits[has_bits])
    absent_p = np.empty(len(absent), np.int64)
    absent_p[source[~has_bits]] = p[~has_bits]
    source_idx, word_idx = np.nonzero(absent)
    zeros = word_idx, source_idx, absent[source_idx, word_idx], absent_p[source_idx]
    return [
        np.append(col[has_bits], extra)
        for col, extra in zip((word, source, bits, p), zeros)
    ]


def _compare_bands(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute one block's partial divergence for each unordered source pair from two bands."""
    lang, *_, first_band, second_band = (part.as_py() for part in key)
    names = rows["source"].combine_chunks().dictionary_encode()
    band = np.empty(len(names.dictionary), np.int64)
    band[names.indices] = rows["band"]
    word, source, bits, p = _with_zero_levels(rows, names.indices.to_numpy())

    divergences = np.zeros((len(band), len(band)), np.int64)
    order = np.argsort(word)
    for idx in np.split(order, np.flatnonzero(run_start_mask(word[order])))[1:]:
        left, right = (
            idx[band[source[idx]] == band_id] for band_id in (first_band, second_band)
        )
        popcounts = np.bitwise_count((bits[left, None] & bits[right]).view(np.uint64))
        i, j = np.nonzero(popcounts)
        a, b = left[i], right[j]
        term_divergences = (p[a] - p[b]) ** 2 // (p[a] + p[b])
        np.add.at(
            divergences, (source[a], source[b]), term_divergences * popcounts[i, j]
        )

    pair_mask = np.outer(band == first_band, band == second_band)
    a, b = np.nonzero(np.triu(pair_mask, 1) if first_band == second_band else pair_mask)
    columns = (
        pa.repeat(lang, len(a)),
        *map(names.dictionary.take, (a, b)),
        divergences[a, b],
    )
    return pa.table(list(columns), [*_GROUP_KEYS, "other", "value"])


@dataclass(frozen=True)
class SourceDivergence:
    """Term counts and divergence metrics for each (lang, source) group.

    In a group with N occurrences of its language's V terms, a term with count c has probability
    `1 + floor(SCALE * (c + 2) / (N + 2 * V))`. The same formula applies to a whole language. The
    per-term divergence is `floor((p - q) ** 2 / (p + q))`, the triangular discrimination summand.
    """

    counts: DataFrame  # lang, source, term, n, lang_n, shard, place
    blocks: DataFrame  # lang, shard, block, size
    groups: Lookup  # lang, source, mass, lang_mass, band, n_bands

    @classmethod
    def fit(cls, documents: DataFrame, min_documents: int = 10) -> SourceDivergence:
        """Count terms in all of `documents` (text, lang, source); other columns are ignored.

        Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased. A language's
        vocabulary contains the terms found in at least `min_documents` of its rows. Nulls are
        treated as empty strings, rows are not deduplicated, and texts are never truncated. Groups
        without terms are still included, and empty input produces empty results.
        """
        filled_cols = (
            F.coalesce(name, F.lit("")).alias(name) for name in [*_GROUP_KEYS, "text"]
        )
        documents = documents.select(*filled_cols)
        counts = staged(_count_frequent_terms(documents, min_documents))
        block = F.floor(F.col("place") / (64 * _BLOCK_WORDS)).alias("block")
        size = (F.max("place") - F.min("place") + 1).alias("size")
        blocks = staged(counts.groupBy("lang", "shard", block).agg(size))

        totals = counts.select(*_GROUP_KEYS, "n").union(
            documents.select(*_GROUP_KEYS, F.lit(0))
        )
        totals = totals.groupBy(*_GROUP_KEYS).agg(F.sum("n").alias("n"))
        n_bands = F.ceil(F.count("*") / _BAND_SOURCES).alias("n_bands")
        languages = totals.groupBy("lang").agg(F.sum("n").alias("lang_n"), n_bands)
        vocab_sizes = blocks.groupBy("lang").agg(F.sum("size").alias("n_terms"))
        smoothing = SMOOTHING * F.coalesce("n_terms", F.lit(0))
        groups = totals.join(
            languages.join(vocab_sizes, "lang", "left"), "lang"
        ).select(
            *_GROUP_KEYS,
            (F.col("n") + smoothing).alias("mass"),
            (F.col("lang_n") + smoothing).alias("lang_mass"),
            F.pmod(F.xxhash64("source"), "n_bands").alias("band"),
            "n_bands",
        )
        return cls(counts, blocks, build_lookup(groups, *_GROUP_KEYS))

    def bitmaps(self) -> DataFrame:
        """Return (lang, source, n, shard, word, bits) bitmaps of each group's terms with count n.

        Bit b of word w represents term id 64 * w + b in the shard. All-zero words are omitted.
        """
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place") % 64)
        grouped = self.counts.groupBy(
            *_GROUP_KEYS, "n", "shard", F.shiftright("place", 6).alias("word")
        )
        return grouped.agg(F.bit_or(bit).alias("bits"))

    def pairs(self) -> DataFrame:
        """Return (lang, source, other, value, rank) for each ordered source pair in a language.

        `value` is the divergence summed over the vocabulary, or 0 if the vocabulary is empty.
        Rank 1 is the most divergent source; ties are broken by name.
        """
        word = F.col("word")
        bitmaps = self.groups.join(self.bitmaps(), "inner").withColumns(
            {"block": F.floor(word / _BLOCK_WORDS), "word": word % _BLOCK_WORDS}
        )
        zero_counts = self.groups.table.join(self.blocks, "lang", "left").withColumn(
            "n", F.lit(0)
        )
        tiles = (
            bitmaps.unionByName(zero_counts, allowMissingColumns=True)
            .withColumn("p", _probability(F.col("n"), "mass"))
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0), F.col("n_bands") - 1))
            )
            .withColumns(
                {
                    "low": F.least("band", "partner"),
                    "high": F.greatest("band", "partner"),
                }
            )
            .drop("n", "mass", "lang_mass", "n_bands", "partner")
            .groupBy("lang", "shard", "block", "low", "high")
        )
        swapped_pair = F.struct(
            F.col("other").alias("source"), F.col("source").alias("other")
        )
        rank = F.row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "other")
        )
        return (
            tiles.applyInArrow(_compare_bands, _PAIRS_SCHEMA)
            .select(
                "lang",
                F.inline(F.array(F.struct("source", "other"), swapped_pair)),
                "value",
            )
            .groupBy(*_GROUP_KEYS, "other")
            .agg(F.sum("value").alias("value"))
            .withColumn("rank", rank)
        )

    def distinctive_terms(self, k: int = 10) -> DataFrame:
        """Return (lang, source, term, value, rank) for each group's top k overrepresented terms.

        A term is overrepresented if it occurs in the group with a higher probability than in the
        language overall. `value` is the per-term divergence; ties are broken by term.
        """
        p, q = F.col("p"), F.col("q")
        divergence = F.call_function("div", (p - q) * (p - q), p + q)
        candidates = (
            self.groups.join(self.counts, "inner")
            .withColumn("p", _probability(F.col("n"), "mass"))
            .withColumn("q", _probability(F.col("lang_n"), "lang_mass"))
            .filter(p > q)
            .select(*_GROUP_KEYS, "term", divergence.alias("value"))
        )
        top_terms = top_rows_per_group(
            candidates, _GROUP_KEYS, [F.desc("value"), "term"], k
        )
        return top_terms.select(*candidates.columns, "rank")
