"""Score documents with a maximum-entropy language model trained on the corpus itself.

Each training word gets its own symbol ID, and one extra symbol represents all out-of-vocabulary
(OOV) words. Features hash the words themselves, including OOV words. The vocabulary stays
distributed: the most frequent words are broadcast, and other tokens get their symbols from a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.batches import (
    split_batches_by_size,
    concat_bytes,
    map_texts,
    split_bytes,
)
from termloom.llm.maxent import END, REACH, MaxEnt, gradient_step, build_history
from termloom.llm.staging import materialize_and_free, staged
from termloom.llm.words import Words
from termloom.operators.lookup import Lookup
from termloom.runtime.arrow import to_list_array

SMOOTHING = 0.1
HASH_BITS = 18
NUM_UPDATES = 6

_END_TOKEN = b""
_NO_MINIBATCH = -1
# Broadcast up to this many short words so that few tokens need a join.
_COMMON_WORDS, _COMMON_WORD_BYTES = 1 << 18, 64
# Each training task emits statistics for all weights, which takes millions of tokens to amortize.
_LEAST_TASK_TOKENS = 1 << 21
_MOST_TASK_TOKENS = 1 << 25
_BLOCK_WEIGHTS = 1 << 15
_REDUCER_BLOCKS = 128
_FAN_IN = 128
# Partitions the driver fetches per update. Each triggers a job, and large ones increase heap usage.
_GRADIENT_PARTS = 24
# The model is initialized from counts that are exact up to 46, and averaged within 2.2% above that.
_LEVELS_PER_DOUBLING = 32

_HISTORY_COLUMNS = [f"back_{distance + 1}" for distance in range(REACH)]
_HISTORY_FIELDS = ", ".join(f"{name}: int" for name in _HISTORY_COLUMNS)
_RARE_TOKENS_SCHEMA = f"rare array<struct<word: binary, {_HISTORY_FIELDS}>>"


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return each word's feature hash: a positive integer, or `END` for the end token."""
    digests = map(xxhash.xxh32_intdigest, words.to_numpy(zero_copy_only=False))
    hashes = np.fromiter(digests, np.int64, len(words)) % np.iinfo(np.int32).max + 1
    return np.where(pc.binary_length(words).to_numpy() > 0, hashes, END).astype(
        np.int32
    )


@dataclass(frozen=True)
class _Tokens:
    """A batch of tokenized texts, with the end token appended to each text."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = Words.of(texts)
        return cls(
            pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])]),
            np.insert(words.ids, words.offsets[1:], len(words.vocabulary)).astype(
                np.intp
            ),
            words.offsets + np.arange(len(texts) + 1),
        )

    def looked_up(self, common_words: _CommonWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in `common_words` (-1 if absent) and its hash."""
        hashes = _hash_words(self.vocabulary)
        return common_words.places(self.vocabulary, hashes)[self.ids], hashes[self.ids]

    def listed(self, mask: np.ndarray, history: np.ndarray) -> pa.Array:
        """Return one list per text with the word and history of each token selected by `mask`."""
        fields = [self.vocabulary.take(self.ids[mask]), *(row[mask] for row in history)]
        items = pa.StructArray.from_arrays(fields, ["word", *_HISTORY_COLUMNS])
        return to_list_array(
            items, np.add.reduceat(mask.astype(np.int64), self.offsets[:-1])
        )


@dataclass(frozen=True)
class _CommonWords:
    """The broadcast subset of the vocabulary. Its size does not affect scores."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    hashes: np.ndarray  # sorted ascending

    @classmethod
    def of(cls, vocabulary: DataFrame) -> _CommonWords:
        """Collect up to `_COMMON_WORDS` of the most frequent words, using a count histogram."""
        short_words = vocabulary.filter(F.length("word") <= _COMMON_WORD_BYTES)
        running_total = F.sum("count").over(Window.orderBy(F.desc("n")))
        histogram = (
            short_words.groupBy("n").count().withColumn("reached", running_total)
        )
        cutoff = (
            histogram.filter(F.col("reached") > _COMMON_WORDS)
            .agg(F.max("n"))
            .first()[0]
            or 0
        )
        common = short_words.filter(F.col("n") > cutoff).toArrow()
        words = common["word"].combine_chunks()
        symbols = common["symbol"].to_numpy()
        hashes = _hash_words(words)
        order = np.lexsort((symbols, hashes))
        return cls(
            words.take(order),
            common["n"].to_numpy()[order],
            symbols[order],
            hashes[order],
        )

    def places(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's index, or -1. On a hash collision, only the most frequent is found."""
        indices = self.hashes.searchsorted(hashes).astype(np.int32)
        candidates = self.words.take(
            pa.array(indices, mask=indices == len(self.hashes))
        )
        return (
            pc.if_else(pc.equal(candidates, words), indices, None)
            .fill_null(-1)
            .to_numpy()
        )

    def decoded(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the common tokens' symbols and history. A code is an index, or ~hash if rare."""
        is_common, hashes = codes >= 0, ~codes
        indices = codes[is_common]
        hashes[is_common] = self.hashes[indices]
        return self.symbols[indices], build_history(hashes).compress(is_common, axis=1)


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each token, returning (word, n)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            tokens = _Tokens.of(batch["text"])
            yield pa.record_batch(
                [tokens.vocabulary, np.bincount(tokens.ids)], ["word", "n"]
            )

    partial_counts = texts.mapInArrow(count_partition, "word binary, n bigint")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _assign_symbol_ids(counts: DataFrame) -> DataFrame:
    """Return (word, n, symbol), numbering the end token first, then words by descending count.

    Ties are broken by suffix so that similar words share tree nodes.
    """
    sort_keys = [
        F.col("word") != _END_TOKEN,
        F.desc("n"),
        F.substring("word", -2, 2),
        "word",
    ]
    sorted_df = staged(
        counts.orderBy(*sort_keys).withColumn("id", F.monotonically_increasing_id())
    )
    # IDs are consecutive within a partition, and their upper bits hold the partition ID.
    sorted_df = sorted_df.withColumn("part", F.shiftright("id", 33))
    partition_stats = sorted_df.groupBy("part").agg(
        F.max("id").alias("last"), F.count("*").alias("size")
    )
    offset = F.sum("size").over(Window.orderBy("part")) - 1 - F.col("last")
    partition_offsets = F.broadcast(
        staged(partition_stats.select("part", offset.alias("shift")))
    )
    symbol = (F.col("id") + F.col("shift")).alias("symbol")
    return sorted_df.join(partition_offsets, "part").select("word", "n", symbol)


def _count_frequency_levels(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and token counts per frequency level, in symbol order.

    Counts have 63 bits, so there are at most about 2,000 levels.
    """
    level = F.floor(F.log2("n") * _LEVELS_PER_DOUBLING)
    levels = counts.groupBy(F.col("word") == _END_TOKEN, level).agg(
        F.count("*"), F.sum("n")
    )
    *_, n_words, n_tokens = (
        np.array(sorted(levels.collect(), reverse=True), int).reshape(-1, 4).T
    )
    return n_words, n_tokens


def _rows_to_token_arrays(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Extract the symbol and history arrays from a batch with one token per row."""
    return rows["symbol"].to_numpy(), np.stack(
        [rows[name].to_numpy() for name in _HISTORY_COLUMNS]
    )


def _sum_block_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the statistics per block, holding at most one model's statistics in memory."""
    sums = {}
    for batch in batches:
        for block, data in zip(batch["block"].to_pylist(), batch["statistics"]):
            sums[block] = sums.get(block, 0) + np.frombuffer(
                data.as_buffer(), np.float32
            )
    for block, total in sums.items():
        yield pa.record_batch({"block": [block], "statistics": [total.tobytes()]})


def _compute_block_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for total in _sum_block_statistics(batches):
        statistics = np.frombuffer(total["statistics"][0].as_buffer(), np.float32)
        step = gradient_step(*statistics.reshape(2, -1))
        yield pa.record_batch({"block": total["block"], "step": [step.tobytes()]})


def _repartition_for_tasks(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Split staged rows into `n_tasks` partitions, shuffling only if they span too few files."""
    n_tasks = max(n_tasks, 1)
    can_coalesce = rows.rdd.getNumPartitions() >= n_tasks
    return rows.coalesce(n_tasks) if can_coalesce else rows.repartition(n_tasks)


def _apply_gradient_step(
    model: MaxEnt, tokens: DataFrame, common_bc: Broadcast, n_tasks: int
) -> None:
    """Update the weights in place from the tree-aggregated feature counts of `tokens`."""
    model_bc = tokens.sparkSession.sparkContext.broadcast(model)
    weights = model.weights.reshape(-1)
    schema = "block bigint, statistics binary"
    blocks = range(0, len(weights), _BLOCK_WEIGHTS)

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = model_bc.value.no_statistics()
        for batch in split_batches_by_size(batches, "codes"):
            codes = np.frombuffer(concat_bytes(batch["codes"])[0], np.int32)
            rare_rows = batch.filter(batch["symbol"].is_valid())
            for symbols, history in (
                common_bc.value.decoded(codes),
                _rows_to_token_arrays(rare_rows),
            ):
                model_bc.value.add_statistics(symbols, totals, history)
        for block in blocks:
            stats = np.array(
                [total[block : block + blocks.step] for total in totals], np.float32
            )
            yield pa.record_batch({"block": [block], "statistics": [stats.tobytes()]})

    def repartition_stats(stats_df: DataFrame, n_copies: int, *keys: str) -> DataFrame:
        n_partitions = -(-n_copies * len(blocks) // _REDUCER_BLOCKS)
        return stats_df.repartition(
            max(n_partitions, min(len(blocks), _GRADIENT_PARTS)), *keys
        )

    stats_df = tokens.coalesce(n_tasks).mapInArrow(compute_statistics, schema)
    while (n_groups := -(-n_tasks // _FAN_IN)) > 1:
        grouped = stats_df.withColumn("group", F.spark_partition_id() % n_groups)
        stats_df = repartition_stats(grouped, n_tasks, "block", "group").mapInArrow(
            _sum_block_statistics, schema
        )
        n_tasks = n_groups
    steps = repartition_stats(stats_df, n_tasks, "block").mapInArrow(
        _compute_block_updates, "block bigint, step binary"
    )
    # Materialize the updates first so the driver can fetch them one partition at a time.
    materialized_steps = materialize_and_free(steps).coalesce(_GRADIENT_PARTS)
    for block, step in materialized_steps.toLocalIterator(prefetchPartitions=True):
        weights[block : block + blocks.step] += np.frombuffer(step, np.float32)
    model_bc.destroy()


@dataclass(frozen=True)
class _EncodedCorpus:
    """Integer-encoded documents, staged by minibatch. The only input to training and scoring."""

    texts: (
        DataFrame  # row, doc_id, minibatch and the `codes` that `_CommonWords` decodes
    )
    rare: DataFrame  # row, minibatch, n, symbol and history of each token not in `_CommonWords`


def _score_common_tokens(
    texts: DataFrame, common_bc: Broadcast, model_bc: Broadcast
) -> DataFrame:
    """Return (row, doc_id, n_tokens) for each encoded text, plus sums over its common tokens."""
    schema = (
        texts.select("row", "doc_id")
        .schema.add("n_tokens", "long")
        .add("n_common", "long")
    )
    schema = (
        schema.add("common_mass", "double").add("common_score", "double").toNullable()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_masses = np.log10(common_bc.value.counts + SMOOTHING)
        for batch in split_batches_by_size(batches, "codes"):
            data, offsets = concat_bytes(batch["codes"])
            codes, offsets = np.frombuffer(data, np.int32), offsets // 4
            is_common, (masses, scores) = codes >= 0, np.zeros((2, len(codes)))
            masses[is_common] = log_masses[codes[is_common]]
            scores[is_common] = model_bc.value.log10_probabilities(
                *common_bc.value.decoded(codes)
            )
            sums = (
                np.add.reduceat(arr, offsets[:-1])
                for arr in (1 * is_common, masses, scores)
            )
            columns = [batch["row"], batch["doc_id"], np.diff(offsets), *sums]
            yield pa.record_batch(columns, schema.names)

    return texts.select("row", "doc_id", "codes").mapInArrow(score_partition, schema)


def _score_rare_tokens(rare_df: DataFrame, model_bc: Broadcast) -> DataFrame:
    """Return (row, n_rare, rare_mass, rare_score) for the tokens `_score_common_tokens` skips."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model_bc.value.log10_probabilities(*_rows_to_token_arrays(batch))
            yield pa.record_batch(
                [batch["row"], batch["n"], scores], ["row", "n", "score"]
            )

    return (
        rare_df.drop("minibatch")
        .mapInArrow(score_partition, "row bigint, n bigint, score double")
        .groupBy("row")
        .agg(
            F.count("n").alias("n_rare"),
            F.sum(F.log10(_null_to_zero("n") + SMOOTHING)).alias("rare_mass"),
            F.sum("score").alias("rare_score"),
        )
    )


@dataclass(frozen=True)
class LanguageModel:
    """Exact token counts and a next-token prediction model.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended.
    """

    vocabulary: Lookup  # word, n, symbol
    common: Broadcast  # vocabulary entries for the most frequent words
    maxent: MaxEnt
    unseen: int  # symbol ID shared by all OOV words
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        updates: int = NUM_UPDATES,
        hash_bits: int = HASH_BITS,
    ) -> LanguageModel:
        """Train on all of `documents` (doc_id, text), with 2 ** `hash_bits` rows per feature.

        Every task holds all weights: 24 MiB by default regardless of corpus size, doubling with
        each extra bit. Null text is treated as empty, duplicate rows count each time, and other
        columns are ignored. With an empty corpus, every token is unknown. The model is independent
        of partitioning, up to floating-point rounding.
        """
        model = cls._counted(documents, hash_bits)
        model._train(model._encoded(documents, _minibatch_id(updates)), updates)
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score) for each row.

        Both scores are log10 probabilities of the whole text: `base_score` uses only smoothed
        unigram counts, and `score` uses the model. A null or empty text is just the end token.
        Rows with null or duplicate IDs are scored too.
        """
        return self._scores(self._encoded(documents, F.lit(_NO_MINIBATCH)))

    @classmethod
    def fit_and_score(
        cls,
        documents: DataFrame,
        is_training: Column,
        updates: int = NUM_UPDATES,
        hash_bits: int = HASH_BITS,
    ) -> tuple[LanguageModel, DataFrame]:
        """Fit a model on the training rows and return it with the scores of all rows.

        Each text is encoded once for both steps. Rows where `is_training` is false or null are
        only scored.
        """
        model = cls._counted(documents.filter(is_training), hash_bits)
        minibatch = F.when(is_training, _minibatch_id(updates)).otherwise(_NO_MINIBATCH)
        corpus = model._encoded(documents, minibatch)
        model._train(corpus, updates)
        return model, model._scores(corpus)

    @classmethod
    def _counted(cls, documents: DataFrame, hash_bits: int) -> LanguageModel:
        """Initialize a unigram model from token counts, before any gradient step."""
        counts = staged(_count_tokens(documents.select("text")))
        # Salt the join: a long word, or one that was rare in training, may be a hot key.
        vocabulary = Lookup(_assign_symbol_ids(counts), ("word",), small=False)
        common_bc = documents.sparkSession.sparkContext.broadcast(
            _CommonWords.of(vocabulary.table)
        )

        n_words, n_tokens = _count_frequency_levels(counts)
        # The OOV symbol has no count, and neither does the end token in an empty corpus.
        repeats = np.append(n_words, 1 if len(n_words) else 2)
        maxent = MaxEnt.unigram(
            np.append(n_tokens, 0) / repeats + SMOOTHING, hash_bits, repeats
        )
        n_symbols, n_tokens, n_words = (
            int(arr.sum()) for arr in (repeats, n_tokens, n_words)
        )
        return cls(vocabulary, common_bc, maxent, n_symbols - 1, n_tokens, n_words)

    def _encoded(self, documents: DataFrame, minibatch: Column) -> _EncodedCorpus:
        common_bc = self.common

        def encode(texts: pa.Array) -> list:
            tokens = _Tokens.of(texts)
            indices, hashes = tokens.looked_up(common_bc.value)
            codes = split_bytes(
                np.where(indices < 0, ~hashes, indices), 4 * tokens.offsets
            )
            return [codes, tokens.listed(indices < 0, build_history(hashes))]

        texts = documents.select("doc_id", "text", minibatch.alias("minibatch"))
        texts = map_texts(
            texts,
            ["doc_id", "minibatch"],
            f"codes binary, {_RARE_TOKENS_SCHEMA}",
            encode,
        )
        texts = staged(
            texts.withColumn("row", F.monotonically_increasing_id()), "minibatch"
        )
        rare_df = self.vocabulary.join(
            texts.select("row", "minibatch", F.inline("rare"))
        )
        rare_df = rare_df.drop("word").withColumn(
            "symbol", F.coalesce("symbol", F.lit(self.unseen))
        )
        return _EncodedCorpus(texts.drop("rare"), staged(rare_df, "minibatch"))

    def _train(self, corpus: _EncodedCorpus, updates: int) -> None:
        """Take a gradient step on each of `updates` minibatches."""
        cores = corpus.texts.sparkSession.sparkContext.defaultParallelism
        batch_size = self.n_tokens // updates
        n_tasks = max(
            min(cores, batch_size // _LEAST_TASK_TOKENS),
            batch_size // _MOST_TASK_TOKENS + 1,
        )
        # Common and rare tokens are stored in separate files, so split the tasks proportionally.
        n_rare = self.n_tokens - int(self.common.value.counts.sum())
        n_rare_tasks = round(n_tasks * n_rare / max(self.n_tokens, 1))
        for batch_id in range(updates):
            in_batch = F.col("minibatch") == batch_id
            texts = _repartition_for_tasks(
                corpus.texts.filter(in_batch).select("codes"), n_tasks - n_rare_tasks
            )
            rare_df = _repartition_for_tasks(
                corpus.rare.filter(in_batch).select("symbol", *_HISTORY_COLUMNS),
                n_rare_tasks,
            )
            tokens = texts.unionByName(rare_df, allowMissingColumns=True)
            _apply_gradient_step(self.maxent, tokens, self.common, n_tasks)

    def _scores(self, corpus: _EncodedCorpus) -> DataFrame:
        model_bc = corpus.texts.sparkSession.sparkContext.broadcast(self.maxent)
        common_scores = _score_common_tokens(corpus.texts, self.common, model_bc)
        log_mass = F.col("common_mass") + _null_to_zero("rare_mass")
        log_normalizer = float(
            np.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        )
        return common_scores.join(
            _score_rare_tokens(corpus.rare, model_bc).hint("merge"), "row", "left"
        ).select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + _null_to_zero("n_rare")).alias("n_known"),
            (log_mass - F.col("n_tokens") * log_normalizer).alias("base_score"),
            (F.col("common_score") + _null_to_zero("rare_score")).alias("score"),
        )


def _minibatch_id(updates: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), updates).cast("int")


def _null_to_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0))
