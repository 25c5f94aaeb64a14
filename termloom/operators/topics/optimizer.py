"""Batch variational Bayes optimizer for LDA, and conversion to and from MLlib models.

The updates match MLlib's online optimizer with the full corpus as the batch and each document's
variational parameters initialized to ones. MLlib iterates per document, which is many times slower.

Building a model from a term-topic matrix requires private Spark APIs. Those calls are confined to
this module, and the package only supports the Spark releases it has been tested against.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession

from termloom.operators.topics.expectation import (
    SettledDocuments,
    mllib_digamma,
    compute_term_weights,
    estimate_working_cells,
)
from termloom.runtime import arrow

SUPPORTED_SPARK = ("4.1",)

# Dirichlet prior on each topic's terms. TF-IDF favours rare terms, so with MLlib's small default
# a document's own rare terms would lock it into the topic it was first assigned to.
TERM_PRIOR = 3.0

# With this shape the gamma distribution has negligible variance, so every sample is exactly 1.
_ZERO_VARIANCE_GAMMA_SHAPE = 2.0**130


def _get_clustering_package(spark: SparkSession, library: str):
    if ".".join(spark.version.split(".")[:2]) not in SUPPORTED_SPARK:
        supported = " or ".join(SUPPORTED_SPARK)
        raise RuntimeError(
            f"fitting topics needs Spark {supported}, not {spark.version}"
        )
    return getattr(spark._jvm.org.apache.spark, library).clustering


def _build_jvm_model(spark: SparkSession, masses: np.ndarray, prior: np.ndarray):
    matrix = DenseMatrix(*masses.shape, masses.ravel("F"))
    clustering = _get_clustering_package(spark, "mllib")
    args = matrix, DenseVector(prior), TERM_PRIOR, _ZERO_VARIANCE_GAMMA_SHAPE
    return callJavaFunc(spark.sparkContext, clustering.LocalLDAModel, *args)


def _fetch_jvm_array(spark: SparkSession, numbers) -> np.ndarray:
    """Copy a JVM vector or matrix (column-major) into a flat NumPy array.

    The data is Base64-encoded because Py4J transfers strings much faster than bytes.
    """
    java, doubles = spark._jvm.java, numbers.toArray()
    buffer = java.nio.ByteBuffer.allocate(8 * len(doubles))
    buffer.asDoubleBuffer().put(doubles)
    encoded = java.util.Base64.getEncoder().encode(buffer)
    text = java.nio.charset.StandardCharsets.US_ASCII.decode(encoded)
    return np.frombuffer(base64.b64decode(text.toString()), ">f8").astype(float)


def to_mllib_model(
    spark: SparkSession, masses: np.ndarray, prior: np.ndarray
) -> LocalLDAModel:
    """Build an MLlib model from a term-topic matrix (one row per term) and a topic prior."""
    args = (
        LDA().uid,
        len(masses),
        _build_jvm_model(spark, masses, prior),
        spark._jsparkSession,
    )
    return LocalLDAModel(_get_clustering_package(spark, "ml").LocalLDAModel(*args))


def get_model_masses(spark: SparkSession, model: LDAModel) -> np.ndarray:
    """Return an MLlib model's term-topic matrix, with one row per term."""
    return (
        _fetch_jvm_array(spark, model._java_obj.topicsMatrix())
        .reshape(-1, model.vocabSize())
        .T
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of digamma using ten recurrence steps and Stirling's series."""
    recurrence_sum = (np.add.outer(np.arange(10.0), x) ** -2).sum(axis=0)
    x = x + 10.0
    r = 1.0 / (x * x)
    series = r * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r * (1 / 30 - r * 5 / 66))))
    return recurrence_sum + r / 2 + (1.0 + series) / x


def _update_prior(prior: np.ndarray, mean_log_shares: np.ndarray) -> np.ndarray:
    """Apply one Newton step (Blei et al., 2003, A.4.2) if all components stay positive."""
    gradient = mean_log_shares - mllib_digamma(prior) + mllib_digamma(prior.sum())
    hessian_diag = -_trigamma(prior)
    offset = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated_prior = prior - (gradient - offset) / hessian_diag
    return updated_prior if (updated_prior > 0).all() else prior


@dataclass(frozen=True)
class BatchOptimizer:
    """Full-batch LDA optimizer over `(indices, tfidf)` rows.

    Each pass scans all of `documents`, so it should be materialized first.
    """

    documents: DataFrame
    learn_prior: bool = False

    def one_pass(
        self, masses: np.ndarray, prior: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each document exactly once and return the updated term-topic matrix and prior."""
        broadcast_weights = self.documents.sparkSession.sparkContext.broadcast(
            compute_term_weights(masses)
        )

        def compute_sufficient_stats(batch: pa.RecordBatch) -> np.ndarray:
            e_step = SettledDocuments(batch, broadcast_weights.value, prior)
            stats = e_step.weighted.sum(), e_step.log_shares(), e_step.expected_counts()
            return np.concatenate(stats, axis=None)

        def sum_slice_stats(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                map(
                    compute_sufficient_stats,
                    arrow.split_batch(batch, estimate_working_cells(batch, len(prior))),
                )
            )

        try:
            vectors = self.documents.select("indices", "tfidf")
            totals = arrow.sum_batches(
                vectors, sum_slice_stats, 1 + len(prior) + masses.size
            )
        finally:
            broadcast_weights.destroy()
        (n_documents,), log_shares, counts = np.split(totals, [1, 1 + len(prior)])
        if not n_documents:
            return masses, prior
        if self.learn_prior:
            prior = _update_prior(prior, log_shares / n_documents)
        return counts.reshape(masses.shape) + TERM_PRIOR, prior
