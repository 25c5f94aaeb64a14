"""Vocabulary, term frequencies and TF-IDF."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import array_sum
from termloom.functions.text import lower_case
from termloom.operators.lookup import Lookup
from termloom.operators.ranking import filter_top_k_candidates, top_rows
from termloom.runtime import arrow
from termloom.runtime.workspace import materialize

VOCABULARY_SIZE = 50_000

# Each task needs enough vector entries to amortise the per-pass cost of loading the model and
# shuffling model-sized partial sums.
_LEAST_TASK_ENTRIES = 20_000
_MOST_TASK_ENTRIES = 8_000_000
# Approximate memory needed to hash and sort one term, in numeric array cells.
_CELLS_PER_TERM = 32


def term_frequencies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `(keys, term)` occurrences into `(keys, term, tf)`. Null terms have tf = 0.

    Filter the result on `tf`: a filter on `term` is pushed down and evaluates each term twice.
    """
    return rows.groupBy(*keys, "term").agg(F.count("term").alias("tf"))


def _build_bags(documents: pa.Array) -> pa.Array:
    """Build a bag of words from each list of terms, ignoring null terms."""
    encoded = documents.flatten().dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy()
    n_codes = len(encoded.dictionary)
    doc_indices = np.repeat(np.arange(len(documents)), arrow.lengths(documents))
    pair_codes, counts = np.unique(
        (doc_indices * n_codes + codes)[codes >= 0], return_counts=True
    )
    doc_indices, codes = np.divmod(pair_codes, n_codes)
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes), counts], ["term", "tf"]
    )
    return arrow.to_list_array(
        entries, np.bincount(doc_indices, minlength=len(documents))
    )


def term_bags(
    rows: DataFrame, keys: Sequence[str], terms: Column | None = None
) -> DataFrame:
    """Aggregate `(keys, term)` rows into `(keys, bag)`, with a `(term, tf)` per distinct term.

    If each row is a whole document, pass its term array as `terms` to count without a shuffle.
    """
    if terms is not None:
        return arrow.map_rows(
            rows.select(*keys, terms.alias("terms")),
            keys,
            "bag array<struct<term: string, tf: bigint>>",
            compute=lambda batch: [_build_bags(batch["terms"])],
            cells=lambda batch: _CELLS_PER_TERM * arrow.lengths(batch["terms"]),
        )
    entry = F.when(F.col("term").isNotNull(), F.struct("term", "tf"))
    return (
        term_frequencies(rows, keys)
        .groupBy(*keys)
        .agg(F.collect_list(entry).alias("bag"))
    )


def _aggregate_term_statistics(frequencies: DataFrame) -> DataFrame:
    return frequencies.groupBy("term").agg(
        F.sum("tf").alias("n"), F.count("*").alias("df")
    )


def row_statistics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each term's total count and document frequency, `(term, n, df)`, from term rows."""
    return _aggregate_term_statistics(
        term_frequencies(rows, keys).filter(F.col("tf") > 0)
    )


def bag_statistics(bags: DataFrame) -> DataFrame:
    """Compute `(term, n, df)` from bags of words."""
    return _aggregate_term_statistics(bags.select(F.inline("bag")))


def array_statistics(
    documents: DataFrame, terms: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `(by, term, n, df)` from term arrays in one aggregation, without document ids."""
    # Append each document's distinct terms to its terms, then use the position to count `n` and
    # `df` separately.
    combined_terms = F.concat("terms", F.array_distinct("terms"))
    rows = (
        documents.select(*by, terms.alias("terms"))
        .select(*by, F.size("terms").alias("length"), combined_terms.alias("both"))
        .select(*by, "length", F.posexplode_outer("both").alias("pos", "term"))
    )
    is_occurrence = F.col("pos") < F.col("length")
    return (
        rows.filter(F.col("term").isNotNull())
        .groupBy(*by, "term")
        .agg(
            F.count_if(is_occurrence).alias("n"), F.count_if(~is_occurrence).alias("df")
        )
    )


def fit_vocabulary(counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Select the `size` most frequent `(term, n, ...)` rows and add a zero-based `term_index`.

    Ties are broken by ascending term, so the result does not depend on partitioning.
    """
    candidates = filter_top_k_candidates(
        counts.filter(F.col("n") > 0), F.col("n"), size
    )
    ranked = top_rows(candidates, [F.desc("n"), "term"], size)
    return ranked.select((F.col("rank") - 1).alias("term_index"), *counts.columns)


def inverse_document_frequency(df: Column, n_documents: Column | int) -> Column:
    """Return the smoothed IDF `ln((n_documents + 1) / (df + 1))`; 0 for a term in all documents."""
    return F.log((F.lit(n_documents) + 1) / (df + 1))


def with_idf(statistics: DataFrame, documents: DataFrame) -> DataFrame:
    """Add `idf` to `(term, df, ...)` rows. The corpus size includes documents with no terms."""
    n_documents = documents.agg(F.count("*")).scalar()
    return statistics.withColumn(
        "idf", inverse_document_frequency(F.col("df"), n_documents)
    )


def _sparse_vectors(bags: pa.Array, vocabulary: pa.Table) -> list[pa.Array]:
    """Return each bag's indices, counts and TF-IDF. `vocabulary` must be sorted by `term_index`."""
    entries = bags.flatten()
    positions = pc.index_in(entries.field("term"), vocabulary["term"], skip_nulls=True)
    positions = positions.fill_null(-1).to_numpy()
    matched = np.flatnonzero(positions >= 0)
    doc_indices = np.repeat(np.arange(len(bags)), arrow.lengths(bags))[matched]
    matched = matched[np.argsort(doc_indices * len(vocabulary) + positions[matched])]
    counts = arrow.values(entries.field("tf"))[matched]
    indices, idf = (
        arrow.values(vocabulary[name])[positions[matched]]
        for name in ("term_index", "idf")
    )
    sizes = np.bincount(doc_indices, minlength=len(bags))
    return [
        arrow.to_list_array(values, sizes)
        for values in (indices, counts, counts * idf.astype(float))
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Indexed terms and their IDF weights, stored as `(term_index, term, idf, ...)` rows."""

    terms: Lookup
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> Vocabulary:
        terms, (size,) = Lookup.measured(table, ["term"], F.count("*"))
        return cls(terms, size)

    @classmethod
    def fit(
        cls,
        bags: DataFrame,
        size: int = VOCABULARY_SIZE,
        stop_words: Sequence[str] = (),
    ) -> Vocabulary:
        """Fit a vocabulary and IDF weights, excluding terms whose lowercase form is a stop word."""
        statistics = bag_statistics(bags)
        if stop_words:
            statistics = statistics.filter(~lower_case("term").isin(*stop_words))
        return cls.of(materialize(with_idf(fit_vocabulary(statistics, size), bags)))

    @property
    def table(self) -> DataFrame:
        return self.terms.table

    def _entries(self, bags: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        entries = self.terms.join(bags.select(*keys, F.inline_outer("bag")), how)
        return entries.withColumn("tfidf", F.col("tf") * F.col("idf"))

    def weights(self, bags: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `(keys, term, tf, tfidf)` for each in-vocabulary term of each document."""
        return self._entries(bags, keys, "inner").select(*keys, "term", "tf", "tfidf")

    def training_vectors(
        self, bags: DataFrame, keys: Sequence[str], partitions: int | None = None
    ) -> DataFrame:
        """Return `(keys, n_terms, indices, tfidf)` in the given number of partitions.

        The partition count does not affect fitted models. It defaults to one per core, provided
        each task is large enough to amortise copying the model. Larger corpora use a multiple of
        the core count so that no core is idle at the end of a pass.
        """
        if partitions is None:
            n_entries = self.table.agg(F.sum("df")).first()[0] or 0
            n_cores = bags.sparkSession.sparkContext.defaultParallelism
            parallelism = max(1, min(n_cores, n_entries // _LEAST_TASK_ENTRIES))
            partitions = parallelism * math.ceil(
                (n_entries // _MOST_TASK_ENTRIES + 1) / parallelism
            )
        columns = [
            *keys,
            array_sum("counts").cast("bigint").alias("n_terms"),
            "indices",
            "tfidf",
        ]
        if self.terms.small:
            # Every task loads the vocabulary, so cap the task count at that of a training pass.
            vectors = self.vectors(bags.coalesce(partitions), keys)
            return vectors.select(columns).repartition(partitions, *keys)
        return self.vectors(bags.repartition(partitions, *keys), keys).select(columns)

    def vectors(self, bags: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one sparse vector per document as `(keys, indices, counts, tfidf)`.

        Indices are in ascending order. A vocabulary within the broadcast limit is sent to the
        tasks to avoid exploding the bags.
        """
        if not self.terms.small:
            return self._joined_vectors(bags, keys)
        vocabulary = (
            self.table.select("term_index", "term", "idf")
            .toArrow()
            .sort_by("term_index")
        )
        index_type = self.table.schema["term_index"].dataType.simpleString()
        count_type = (
            bags.schema["bag"].dataType.elementType["tf"].dataType.simpleString()
        )
        return arrow.map_rows(
            bags.select(*keys, "bag"),
            keys,
            f"indices array<{index_type}>, counts array<{count_type}>, tfidf array<double>",
            compute=lambda batch: _sparse_vectors(batch["bag"], vocabulary),
            cells=lambda batch: _CELLS_PER_TERM * arrow.lengths(batch["bag"]),
        )

    def _joined_vectors(self, bags: DataFrame, keys: Sequence[str]) -> DataFrame:
        entry = F.when(
            F.col("term_index").isNotNull(), F.struct("term_index", "tf", "tfidf")
        )
        return (
            self._entries(bags, keys, "left")
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select(
                *keys,
                F.col("entries.term_index").alias("indices"),
                F.col("entries.tf").alias("counts"),
                F.col("entries.tfidf").alias("tfidf"),
            )
        )
