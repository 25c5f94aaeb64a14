"""Train and apply naive Bayes with add-one (Laplace) smoothing and an unsmoothed prior.

MLlib's implementation smooths the prior and needs the whole vocabulary on one machine. This model
is a table with one row per term, broadcast in full only when small. Larger models broadcast a
bounded number of the most frequent terms, so most tokens are still scored without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.arrays import array_sum, elementwise_sum
from termloom.functions.text import distinct_tokens
from termloom.operators.bayes.classes import MAX_CLASSES, Classes, read_classes
from termloom.operators.lookup import Lookup
from termloom.operators.ranking import filter_top_k_candidates
from termloom.operators.text import explode_tokens, collect_in_text_order
from termloom.runtime.partitioning import single_row_df
from termloom.runtime.sizing import broadcast_limit, collect_bounded
from termloom.runtime.workspace import materialize

# Longer terms are never treated as common, which bounds the size of each broadcast row.
_COMMON_TERM_BYTES = 64


def _double_array(values: Sequence[float]) -> Column:
    return F.lit([float(value) for value in values]).cast("array<double>")


def explode_terms(
    documents: DataFrame, tokens: Column | str, *columns: Column | str
) -> DataFrame:
    """Return one `(columns, term)` row per non-null token."""
    exploded = documents.select(*columns, F.explode_outer(tokens).alias("term"))
    return exploded.filter(F.col("term").isNotNull())


@dataclass(frozen=True)
class NaiveBayesModel:
    """A model stored as per-class totals and `(term, counts)` rows with one count per class."""

    classes: Classes
    n_documents: Sequence[float]
    n_tokens: Sequence[float]
    vocabulary_size: int
    counts: Lookup

    @classmethod
    def train(
        cls, documents: DataFrame, label: str = "label", binary: bool = False
    ) -> NaiveBayesModel:
        """Train a model on the `tokens` of the labelled documents.

        With `binary`, each term is counted at most once per document. Unlike in Bernoulli naive
        Bayes, absent terms do not contribute to the score.
        """
        labelled = documents.filter(F.col(label).isNotNull())
        classes, n_documents = read_classes(labelled.groupBy(label).count())
        tokens = distinct_tokens("tokens") if binary else "tokens"
        indexed = labelled.select(classes.index_of(label), "tokens")
        by_term = explode_terms(indexed, tokens, "class_index").groupBy("term")
        counts = by_term.agg(classes.tally().alias("counts"))
        return cls.of(classes, n_documents, materialize(counts))

    @classmethod
    def from_tables(
        cls, class_sizes: DataFrame, term_counts: DataFrame
    ) -> NaiveBayesModel:
        """Rebuild a model from `(label, n_docs)` and `(term, label, n)` rows."""
        classes, n_documents = read_classes(class_sizes.select("label", "n_docs"))
        indexed = term_counts.select("term", "n", classes.index_of("label"))
        counts = indexed.groupBy("term").agg(classes.tally("n").alias("counts"))
        return cls.of(classes, n_documents, materialize(counts))

    @classmethod
    def of(
        cls, classes: Classes, n_documents: Sequence[float], counts: DataFrame
    ) -> NaiveBayesModel:
        """Build a model from materialized `(term, counts)` rows. Counts may be fractional."""
        aggregates = F.count("*"), elementwise_sum("counts", len(classes))
        lookup, (vocabulary_size, n_tokens) = Lookup.measured(
            counts, ["term"], *aggregates
        )
        return cls(
            classes, tuple(n_documents), tuple(n_tokens), vocabulary_size, lookup
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesModel:
        """Read a model written by `save`."""
        totals = spark.read.parquet(f"{path}/classes")
        rows = sorted(collect_bounded(totals, MAX_CLASSES, "classes"))
        return cls(
            Classes(tuple(row.label for row in rows), totals.schema["label"].dataType),
            n_documents=tuple(row.n_documents for row in rows),
            n_tokens=tuple(row.n_tokens for row in rows),
            vocabulary_size=rows[0].vocabulary_size if rows else 0,
            counts=Lookup.of(spark.read.parquet(f"{path}/counts"), "term"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory as the Parquet tables `classes` and `counts`."""
        totals = self._per_class(
            single_row_df(self.counts.table.sparkSession),
            n_documents=_double_array(self.n_documents),
            n_tokens=_double_array(self.n_tokens),
        )
        class_stats = totals.withColumn("vocabulary_size", F.lit(self.vocabulary_size))
        class_stats.write.parquet(f"{path}/classes")
        self.counts.table.write.parquet(f"{path}/counts")

    @property
    def log_priors(self) -> list[float]:
        total = sum(self.n_documents)
        return [math.log(n / total) for n in self.n_documents]

    def _log_likelihoods(self) -> Column:
        denominators = _double_array([n + self.vocabulary_size for n in self.n_tokens])
        return F.zip_with(
            "counts", denominators, lambda n, total: F.log((n + 1) / total)
        )

    def _per_class(
        self, table: DataFrame, *columns: str, **arrays: Column
    ) -> DataFrame:
        """Explode per-class arrays into one row per `label`, passing `columns` through."""
        aliased = [array.alias(name) for name, array in arrays.items()]
        zipped = F.arrays_zip(self.classes.as_array().alias("label"), *aliased)
        return table.select(*columns, F.inline(zipped))

    def priors(self) -> DataFrame:
        """Return `(label, n_docs, log_prior, n_tokens, vocabulary_size, denominator)` per class."""
        stats = self._per_class(
            single_row_df(self.counts.table.sparkSession),
            n_docs=F.lit(list(self.n_documents)).cast("array<bigint>"),
            log_prior=_double_array(self.log_priors),
            n_tokens=F.lit(list(self.n_tokens)).cast("array<bigint>"),
        )
        size = F.lit(self.vocabulary_size).cast("bigint")
        return stats.withColumns(
            {"vocabulary_size": size, "denominator": F.col("n_tokens") + size}
        )

    def vocabulary(self) -> DataFrame:
        """Return the terms the model has weights for, as a single `term` column."""
        return self.counts.table.select("term")

    def likelihoods(self) -> DataFrame:
        """Return `(term, label, n, log_likelihood)` per term and class, including zero counts."""
        arrays = {"n": F.col("counts"), "log_likelihood": self._log_likelihoods()}
        return self._per_class(self.counts.table, "term", **arrays)

    def log_ratios(self) -> DataFrame:
        """Return `(term, label, n, log_ratio)` per term and class.

        `log_ratio` is the class's log-likelihood minus the highest among the other classes.
        """
        weighted = self.counts.table.withColumn("weights", self._log_likelihoods())
        ranked = weighted.withColumn("ranked", F.sort_array("weights", asc=False))
        best = F.get("ranked", 0)
        runner_up = F.get("ranked", 1)
        ratios = F.transform(
            "weights", lambda w: w - F.when(w == best, runner_up).otherwise(best)
        )
        class_ratios = self._per_class(
            ranked, "term", n=F.col("counts"), log_ratio=ratios
        )
        return class_ratios.filter(F.lit(len(self.classes) > 1))

    def pruned(self, max_terms: int) -> NaiveBayesModel:
        """Keep the top `max_terms` terms by frequency times log-likelihood range across classes.

        Retained weights are unchanged, and pruned terms are treated as out of vocabulary.
        """
        if self.vocabulary_size <= max_terms:
            return self
        weights = self._log_likelihoods()
        impact = array_sum("counts") * (F.array_max(weights) - F.array_min(weights))
        scored = self.counts.table.withColumn("impact", impact)
        candidates = filter_top_k_candidates(
            scored, F.floor("impact"), max_terms
        ).orderBy(F.desc("impact"), "term")
        top_terms = materialize(candidates.limit(max_terms).drop("impact"))
        return replace(self, counts=Lookup.of(top_terms, "term"))

    def known_tokens(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `(keys, known, n_unknown)`: in-vocabulary tokens and the unknown token count."""
        lookup = replace(
            self.counts, table=self.vocabulary().withColumn("seen", F.lit(True))
        )
        tokens = explode_tokens(documents, keys, "tokens").withColumnRenamed(
            "token", "term"
        )
        return (
            lookup.join(tokens)
            .groupBy(*keys)
            .agg(
                collect_in_text_order(F.when(F.col("seen"), F.col("term"))).alias(
                    "known"
                ),
                (F.count("term") - F.count("seen")).alias("n_unknown"),
            )
        )

    def _is_common(self) -> Column:
        """Build a predicate for frequent terms whose weights fit within the broadcast limit.

        The bound holds for any corpus: fewer than k terms can each exceed 1/k of training tokens.
        """
        row_bytes = _COMMON_TERM_BYTES + 8 * len(self.classes)
        max_terms = broadcast_limit(self.counts.table.sparkSession) // row_bytes
        is_frequent = array_sum("counts") * max_terms > float(sum(self.n_tokens))
        return is_frequent & (F.octet_length("term") <= _COMMON_TERM_BYTES)

    def _weighted(self, tokens: DataFrame) -> DataFrame:
        """Join `weights` on `term`. Rows with null weights only ensure no document is dropped."""
        table = self.counts.table
        weights = self._log_likelihoods().alias("weights")
        if self.counts.small:
            return replace(self.counts, table=table.select("term", weights)).join(
                tokens
            )
        is_common = self._is_common()
        common = materialize(table.filter(is_common).select("term", weights))
        rare_lookup = replace(
            self.counts, table=table.filter(~is_common).select("term", weights)
        )
        # Materialize because the salted join reads its input twice.
        unmatched = materialize(
            tokens.join(F.broadcast(common.select("term")), "term", "left_anti")
        )
        broadcast_joined = tokens.join(F.broadcast(common), "term", "left")
        return broadcast_joined.unionByName(rare_lookup.join(unmatched, "inner"))

    def score_arrays(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `(keys, n_known, scores)`. Documents with no known tokens get the log priors."""
        tokens = documents.select(*keys, F.explode_outer("tokens").alias("term"))
        log_likelihoods = elementwise_sum("weights", len(self.classes))
        aggregated = (
            self._weighted(tokens)
            .groupBy(*keys)
            .agg(F.count("weights").alias("n_known"), log_likelihoods.alias("scores"))
        )
        scores = F.zip_with(
            "scores", _double_array(self.log_priors), lambda a, b: a + b
        )
        return aggregated.withColumn("scores", scores)

    def score(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return unnormalised `(keys, label, n_known, log_score)` rows per document and class."""
        scored = self.score_arrays(documents, keys)
        class_scores = self._per_class(
            scored, *keys, "n_known", log_score=F.col("scores")
        )
        return class_scores.select(*keys, "label", "n_known", "log_score")

    def predict(
        self, documents: DataFrame, keys: Sequence[str], dedupe: bool = False
    ) -> DataFrame:
        """Return `(keys, predicted, log_score)`, or no rows if the model has no classes.

        Every token occurrence is counted, even for binary models, unless `dedupe` is set.
        """
        if dedupe:
            documents = documents.withColumn("tokens", distinct_tokens("tokens"))
        predicted, log_score = self.classes.winner("scores")
        scored = self.score_arrays(documents, keys).filter(F.lit(len(self.classes) > 0))
        return scored.select(
            *keys, predicted.alias("predicted"), log_score.alias("log_score")
        )

    def fill_labels(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `(keys, label, assigned)`, assigning the prediction only where `label` is null."""
        labelled = documents.filter(F.col("label").isNotNull())
        scored = self.score_arrays(
            documents.filter(F.isnull("label")), [*keys, "label"]
        )
        predicted, _ = self.classes.winner("scores")
        return labelled.select(*keys, "label", F.col("label").alias("assigned")).union(
            scored.select(*keys, "label", predicted)
        )
