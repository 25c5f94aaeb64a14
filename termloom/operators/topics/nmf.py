"""Non-negative matrix factorisation (NMF) of a TF-IDF matrix by alternating least squares.

With the term factors fixed, each document's factors can be solved independently. Each pass
therefore solves them inside the tasks and emits only partial sums, which are aggregated by term.
Broadcast and collected data scale with vocabulary size times rank, not with the document count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termloom.functions.arrays import elementwise_sum
from termloom.operators.features import Vocabulary
from termloom.runtime import arrow
from termloom.runtime.workspace import materialize

MAX_FACTOR_CELLS = 32_000_000

_SWEEPS = 12


def _nonnegative_solve(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Minimise `f @ gram @ f - 2 * f @ p` over f >= 0 for each row p, by coordinate descent."""
    targets = np.ascontiguousarray(products.T)
    factors = np.maximum(
        np.linalg.pinv(gram, hermitian=True, rcond=1e-8) @ targets, 0.0
    )
    for _ in range(_SWEEPS):
        for j in np.flatnonzero(np.diag(gram) > 0):
            step = (targets[j] - gram[j] @ factors) / gram[j, j]
            factors[j] = np.maximum(factors[j] + step, 0.0)
    return factors.T


def _estimate_working_cells(batch: pa.RecordBatch) -> np.ndarray:
    return 8 * arrow.lengths(batch["indices"])


def _solve_document_factors(
    batch: pa.RecordBatch, term_factors: np.ndarray
) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(batch)), arrow.lengths(batch["indices"]))
    term_indices = arrow.values(batch["indices"])
    tfidf = arrow.values(batch["tfidf"])
    products = [
        np.bincount(doc_indices, tfidf * factor[term_indices], len(batch))
        for factor in term_factors.T
    ]
    return _nonnegative_solve(np.stack(products, axis=1), term_factors.T @ term_factors)


def _partial_sums(batch: pa.RecordBatch, term_factors: np.ndarray) -> np.ndarray:
    """Return the rows of `X'W`, one per term, followed by those of `W'W`."""
    doc_factors = _solve_document_factors(batch, term_factors)
    term_indices = arrow.values(batch["indices"])
    tfidf = arrow.values(batch["tfidf"])
    sizes = arrow.lengths(batch["indices"])
    products = [
        np.bincount(term_indices, tfidf * np.repeat(f, sizes), len(term_factors))
        for f in doc_factors.T
    ]
    return np.vstack([np.stack(products, axis=1), doc_factors.T @ doc_factors])


def _corpus_sums(
    vectors: DataFrame, term_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_terms, rank = term_factors.shape
    broadcast_factors = vectors.sparkSession.sparkContext.broadcast(
        np.asfortranarray(term_factors)
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms + rank, rank))
        for batch in batches:
            for chunk in arrow.split_batch(batch, _estimate_working_cells(batch)):
                total += _partial_sums(chunk, broadcast_factors.value)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                "sums": arrow.matrix_to_list_array(total[nonzero_rows]),
            }
        )

    partition_sums = vectors.select("indices", "tfidf").mapInArrow(
        sum_partition, "row long, sums array<double>"
    )
    merged = (
        partition_sums.groupBy("row")
        .agg(elementwise_sum("sums", rank).alias("sums"))
        .toArrow()
    )
    broadcast_factors.destroy()
    sums = np.zeros((n_terms + rank, rank))
    sums[merged["row"].to_numpy()] = arrow.values(merged["sums"]).reshape(-1, rank)
    return sums[:n_terms], sums[n_terms:]


def _fit_term_factors(
    vectors: DataFrame,
    shape: tuple[int, int],
    seed: int,
    max_passes: int,
    tolerance: float,
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    factors, explained = np.zeros(shape), 0.0
    for _ in range(max_passes):
        empty_topics = ~factors.any(axis=0)
        factors[:, empty_topics] = (
            rng.exponential(size=(shape[0], empty_topics.sum())) ** 3
        )
        products, gram = _corpus_sums(
            vectors, factors / np.linalg.norm(factors, axis=0)
        )
        factors = _nonnegative_solve(products, gram)
        previous = explained
        explained = 2 * (factors * products).sum() - (factors.T @ factors * gram).sum()
        if explained - previous <= tolerance * explained:
            break
    return factors


@dataclass(frozen=True)
class Factorisation:
    """`(keys, factors)` and `(term, factors)` rows whose dot products approximate TF-IDF."""

    documents: DataFrame
    terms: DataFrame


def factorise(
    bags: DataFrame,
    keys: Sequence[str],
    vocabulary: Vocabulary,
    rank: int = 10,
    seed: int = 123,
    max_passes: int = 40,
    tolerance: float = 0.002,
) -> Factorisation:
    """Factorise the TF-IDF matrix into `rank` topics.

    Stops early once a pass's relative gain in the explained sum of squares is at most `tolerance`.
    """
    shape = (max(vocabulary.size, 1), rank)
    if shape[0] * rank > MAX_FACTOR_CELLS:
        raise ValueError(
            f"{shape[0]:,} terms by {rank} topics is too large a model to broadcast"
        )
    spark = bags.sparkSession
    vectors = materialize(vocabulary.training_vectors(bags, keys).drop("n_terms"))
    term_factors = _fit_term_factors(vectors, shape, seed, max_passes, tolerance)
    broadcast_factors = spark.sparkContext.broadcast(np.asfortranarray(term_factors))
    documents = arrow.map_rows(
        vectors,
        keys,
        "factors array<double>",
        compute=lambda batch: [
            arrow.matrix_to_list_array(
                _solve_document_factors(batch, broadcast_factors.value)
            )
        ],
        cells=_estimate_working_cells,
    )
    factors_table = pa.table(
        {
            "term_index": np.arange(shape[0]),
            "factors": arrow.matrix_to_list_array(term_factors),
        }
    )
    terms = spark.createDataFrame(factors_table).join(vocabulary.table, "term_index")
    return Factorisation(documents, terms.select("term", "factors"))
