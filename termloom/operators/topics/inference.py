"""Apply a saved topic model to new documents by variational inference (Blei et al., 2003).

Weighted terms are aggregated into one row per document. The fixed-point iteration needs the
digamma function, which Spark lacks, so it runs in NumPy on batches of those rows. A model within
the broadcast limit is sent to the tasks as one matrix; a larger one is joined to the terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import dominant_topic, elementwise_sum
from termloom.operators.features import term_frequencies
from termloom.operators.lookup import Lookup
from termloom.runtime import arrow

TOPIC_PRIOR = 0.1
ITERATIONS = 50

# Documents are processed in groups whose weights fit in one core's CPU cache.
_GROUP_CELLS = 1 << 17

_STEP_PRODUCTS = np.array([step * (9.0 - step) for step in range(5)])


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma for positive `x` using ten recurrence steps, then Stirling's series."""
    recurrence_sum = (1.0 / np.add.outer(np.arange(10.0), x)).sum(axis=0)
    x = x + 10.0
    r = 1.0 / (x * x)
    series = r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))
    return np.log(x) - 0.5 / x - series - recurrence_sum


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute `exp(digamma(x))` with half the divisions and no logarithm.

    The ten recurrence terms are paired from both ends, and the series expands the exponential
    directly.
    """
    shifted = x + 9.0
    pairs = np.add.outer(_STEP_PRODUCTS, x * shifted)
    recurrence_sum = np.add.reduce(np.divide(-1.0, pairs, out=pairs)) * (x + shifted)
    shifted += 0.5
    r = 1.0 / (shifted * shifted)
    series = r * (
        1 / 24 - r * (37 / 5760 - r * (10313 / 2903040 - r * (5509121 / 1393459200)))
    )
    return shifted * (1.0 + series) * np.exp(recurrence_sum)


def _bucket_by_length(sizes: np.ndarray, n_topics: int) -> Iterator[np.ndarray]:
    """Yield indices of non-empty documents, grouped by similar length to minimise padding."""
    non_empty = np.flatnonzero(sizes)
    buckets = np.ceil(2 * np.log2(sizes[non_empty]))
    for bucket in np.unique(buckets):
        doc_indices = non_empty[buckets == bucket]
        group_size = max(1, _GROUP_CELLS // (sizes[doc_indices].max() * n_topics))
        yield from np.split(
            doc_indices, range(group_size, len(doc_indices), group_size)
        )


def infer_topic_masses(
    tfidf: np.ndarray, weights: np.ndarray, sizes: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer each document's Dirichlet parameters; documents without terms get zeros.

    `tfidf` and the rows of `weights` hold one entry per term, concatenated across documents.
    """
    masses = np.zeros((len(sizes), weights.shape[1]))
    offsets = np.cumsum(sizes) - sizes
    for doc_indices in _bucket_by_length(sizes, weights.shape[1]):
        positions = np.arange(sizes[doc_indices].max())
        valid_mask = positions < sizes[doc_indices, None]
        flat_indices = offsets[doc_indices, None] + positions * valid_mask
        padded_tfidf = (tfidf[flat_indices] * valid_mask)[:, :, None]
        term_weights = np.ascontiguousarray(weights[flat_indices].transpose(0, 2, 1))
        gamma = np.ones((len(doc_indices), weights.shape[1]))
        for _ in range(ITERATIONS):
            topic_weights = np.exp(digamma(gamma))
            normalizer = (topic_weights[:, None, :] @ term_weights).transpose(0, 2, 1)
            gamma = (
                prior
                + topic_weights * (term_weights @ (padded_tfidf / normalizer))[:, :, 0]
            )
        masses[doc_indices] = gamma
    return masses


def _infer_mixtures(
    documents: pa.Array, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    tfidf = arrow.values(documents.flatten().field("x"))
    masses = infer_topic_masses(tfidf, weights, arrow.lengths(documents), prior)
    totals = masses.sum(axis=1, keepdims=True)
    return masses / np.where(totals > 0, totals, 1.0)


def _compute_likelihoods(
    documents: pa.Array, weights: np.ndarray, prior: np.ndarray
) -> list[np.ndarray]:
    tfidf = arrow.values(documents.flatten().field("x"))
    doc_indices = np.repeat(np.arange(len(documents)), arrow.lengths(documents))
    log_probs = np.log(
        (_infer_mixtures(documents, weights, prior)[doc_indices] * weights).sum(axis=1)
    )
    return [
        np.bincount(doc_indices, values, len(documents)).astype(float)
        for values in (tfidf, tfidf * log_probs)
    ]


def _compute_expected_counts(
    documents: pa.Array, weights: np.ndarray, prior: np.ndarray
) -> pa.RecordBatch:
    tfidf, term_indices = (
        arrow.values(documents.flatten().field(name)) for name in ("x", "term_index")
    )
    sizes = arrow.lengths(documents)
    masses = infer_topic_masses(tfidf, weights, sizes, prior)[sizes > 0]
    contributions = weights * np.repeat(
        np.exp(digamma(masses)), sizes[sizes > 0], axis=0
    )
    contributions *= (tfidf / contributions.sum(axis=1))[:, None]
    unique_terms, inverse = np.unique(term_indices, return_inverse=True)
    counts = np.stack(
        [np.bincount(inverse, column) for column in contributions.T], axis=1
    ).astype(float)
    return pa.record_batch(
        {"term_index": unique_terms, "counts": arrow.matrix_to_list_array(counts)}
    )


@dataclass(frozen=True)
class SavedTopics:
    """A topic model stored as `(term_index, term, idf, weights)` rows, one weight per topic."""

    terms: Lookup
    prior: tuple[float, ...]

    @classmethod
    def of(cls, table: DataFrame, prior: Sequence[float] | None = None) -> SavedTopics:
        """Build from a model table. The document-topic `prior` defaults to 0.1 per topic."""
        model_df = table.select(
            F.col("term_index").cast("bigint"), "term", "idf", "weights"
        )
        if prior is None:
            first_row = model_df.select(F.size("weights")).first()
            prior = [TOPIC_PRIOR] * (first_row[0] if first_row else 1)
        return cls(Lookup.of(model_df, "term"), tuple(prior))

    @property
    def n_topics(self) -> int:
        return len(self.prior)

    def _weighted_documents(
        self, term_counts: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        tfidf = F.col("tf") * F.col("idf")
        extra_cols = [] if self.terms.small else ["weights"]
        entry = F.when(tfidf > 0, F.struct("term_index", tfidf.alias("x"), *extra_cols))
        return (
            self.terms.join(term_counts)
            .groupBy(*keys)
            .agg(F.collect_list(entry).alias("entries"))
        )

    @cached_property
    def _weights_of(self) -> Callable[[pa.Array], np.ndarray]:
        """A function that returns the model weights for each entry of the given documents.

        Small models use an in-memory lookup; for large models, the entries include their weights.
        """
        shape = (-1, self.n_topics)
        if not self.terms.small:
            return lambda documents: arrow.values(
                documents.flatten().field("weights")
            ).reshape(shape)
        model = (
            self.terms.table.select("term_index", "weights")
            .toArrow()
            .sort_by("term_index")
        )
        model_indices = arrow.values(model["term_index"])
        matrix = arrow.values(model["weights"])

        def look_up_weights(documents: pa.Array) -> np.ndarray:
            term_indices = arrow.values(documents.flatten().field("term_index"))
            return matrix.reshape(shape)[model_indices.searchsorted(term_indices)]

        return look_up_weights

    def _per_document(
        self,
        term_counts: DataFrame,
        keys: Sequence[str],
        result_schema: str,
        compute: Callable,
    ) -> DataFrame:
        """Return `keys` plus the columns produced by `compute(documents, weights, prior)`."""
        prior = np.array(self.prior)
        get_weights = self._weights_of
        return arrow.map_rows(
            self._weighted_documents(term_counts, keys),
            keys,
            result_schema,
            compute=lambda batch: compute(
                batch["entries"], get_weights(batch["entries"]), prior
            ),
            cells=lambda batch: arrow.lengths(batch["entries"]) * len(prior),
        )

    def infer(self, term_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `(keys, mixture, topic)` for each document.

        Documents with no positive TF-IDF value get an all-zero mixture and a null topic.
        """
        return self.infer_counted(term_frequencies(term_rows, keys), keys)

    def infer_counted(self, term_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Infer topics as in `infer`, from precomputed `(keys, term, tf)` rows."""
        mixtures = self._per_document(
            term_counts,
            keys,
            "mixture array<double>",
            lambda *args: [arrow.matrix_to_list_array(_infer_mixtures(*args))],
        )
        return mixtures.withColumn("topic", dominant_topic("mixture"))

    def likelihoods(self, term_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `(keys, weight, log_likelihood)` for each document under its inferred mixture.

        Terms are weighted by TF-IDF, whose sum is `weight`. Both are 0 if no term has any weight.
        """
        result_schema = "weight double, log_likelihood double"
        return self._per_document(
            term_frequencies(term_rows, keys), keys, result_schema, _compute_likelihoods
        )

    def expected_counts(self, term_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `(term_index, counts)` with each term's expected TF-IDF weight per topic."""
        prior = np.array(self.prior)
        get_weights = self._weights_of

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in arrow.split_batch(
                    batch, arrow.lengths(batch["entries"]) * len(prior)
                ):
                    yield _compute_expected_counts(
                        chunk["entries"], get_weights(chunk["entries"]), prior
                    )

        term_counts = term_frequencies(term_rows, keys)
        documents = self._weighted_documents(term_counts, keys).select("entries")
        partial_counts = documents.mapInArrow(
            compute_partial_counts, "term_index bigint, counts array<double>"
        )
        total = elementwise_sum("counts", self.n_topics)
        return partial_counts.groupBy("term_index").agg(total.alias("counts"))
