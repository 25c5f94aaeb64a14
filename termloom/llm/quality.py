"""Score text quality by comparing compression with dictionaries of good and bad examples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.runtime.arrow import matrix_to_list_array
from termloom.runtime.workspace import materialize

_ZSTD_LEVEL = 3
# Compress in chunks; otherwise a long text would match against itself instead of the dictionary.
_CHUNK_BYTES = 2048
# Length smoothing: savings on texts about this short are mostly noise and are down-weighted.
_SHORT_BYTES = 64
_RIDGE_PENALTY = 0.01


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a zstd dictionary, falling back to the raw examples if there is too little data."""
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    if sum(map(len, chunks)) <= 2 * size:
        return b"".join(chunks)[:size]
    return zstandard.train_dictionary(
        size, chunks, k=256, d=8, level=_ZSTD_LEVEL
    ).as_bytes()


def _features(text: Column | str, dictionaries: tuple[bytes, bytes]) -> Column:
    """Compute the feature vector [saving, compression ratio, shortness] of a text.

    The saving is the bytes saved by the good dictionary over the bad one, per byte of text. The
    other two help interpret a small saving, since repetitive or short texts gain little from
    either dictionary.
    """

    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                _ZSTD_LEVEL, zstandard.ZstdCompressionDict(content), write_dict_id=False
            ).compress
            for content in dictionaries
        )
        for texts in batches:
            features = np.empty((len(texts), 3))
            for row, data in zip(
                features, texts.cast(pa.binary()).fill_null(b"").to_pylist()
            ):
                bad_size, good_size = (
                    sum(map(len, map(compress, _pieces(data))))
                    for compress in (compress_bad, compress_good)
                )
                row[:] = bad_size - good_size, good_size, _SHORT_BYTES
                row /= len(data) + _SHORT_BYTES
            yield matrix_to_list_array(features)

    # Mark as nondeterministic so the optimizer cannot duplicate the UDF and repeat the compression.
    return F.arrow_udf(extract_features, "array<double>").asNondeterministic()(text)


def _calibrate(features: np.ndarray, labels: np.ndarray, prior: float) -> np.ndarray:
    """Fit a logistic regression with Newton's method, reweighting the classes to match `prior`."""
    sample_weight = np.where(
        labels, prior / labels.mean(), (1 - prior) / (1 - labels.mean())
    )
    scale = np.array([features[:, 0].std() + 1e-9, features[:, 1].std() + 0.05, 1, 1])
    inputs = np.column_stack([features, np.ones(len(labels))]) / scale
    coefficients = np.zeros(len(scale))
    ridge = _RIDGE_PENALTY * np.eye(len(scale))
    for _ in range(200):
        probs = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        gradient = inputs.T @ (sample_weight * (labels - probs)) - ridge @ coefficients
        hessian = (inputs.T * sample_weight * probs * (1 - probs)) @ inputs + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1, np.abs(step).max())
    return coefficients / scale


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` texts per class, numbered from 1 in `draw`, empty texts last."""
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    bad_labels, good_labels = (
        labels.filter(F.col("label") == label).orderBy(*sort_keys).limit(max_examples)
        for label in (0, 1)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(bad_labels.union(good_labels)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.col("text") == "", *sort_keys)
    )
    return materialize(texts.select("label", "text", sample_rank.alias("draw")))


def _collect_training_texts(examples: DataFrame, max_bytes: int) -> list[list[bytes]]:
    """Collect up to `max_bytes` of example text per class, ordered by `draw`.

    The budget is allocated round-robin, one chunk per example at a time, so long texts neither
    crowd out the others nor get excluded because of their length.
    """
    data = F.col("text").cast("binary")
    start = F.col("start")
    last_offset = F.greatest(
        F.least(F.length(data), F.lit(max_bytes)) - 1, F.lit(0)
    ).cast("int")
    chunk_size = F.least(F.length(data) - start, F.lit(_CHUNK_BYTES))
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("start", "draw")
    )
    byte_limits = (
        examples.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_offset, F.lit(_CHUNK_BYTES)))
        )
        .select("label", "draw", "start", chunk_size.alias("size"))
        .withColumn(
            "size", F.col("size") - F.greatest(cumulative_bytes - max_bytes, F.lit(0))
        )
        .filter(F.col("size") > 0)
        .groupBy("label", "draw")
        .agg(F.sum("size").cast("int").alias("size"))
    )
    with_limits = examples.join(byte_limits, ["label", "draw"])
    rows = sorted(
        with_limits.select("label", "draw", F.substr(data, F.lit(1), "size")).collect()
    )
    return [
        [bytes(text) for label, _, text in rows if label == class_label]
        for class_label in (0, 1)
    ]


@dataclass(frozen=True)
class CompressionClassifier:
    """A logistic quality classifier based on compressed sizes under two zstandard dictionaries."""

    dictionaries: tuple[bytes, bytes]  # bad, good
    coefficients: tuple[float, ...]  # saving, compression ratio, shortness, intercept

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 4000,
        max_training_bytes: int = 8 << 20,
        dictionary_bytes: int = 128 << 10,
    ) -> CompressionClassifier:
        """Train on `documents` (doc_id, text) and `labels` (doc_id, label: 1 good, 0 bad).

        Up to `max_examples` documents per class are sampled by a hash of their id. Half train the
        class's dictionary, up to `max_training_bytes`. The rest are held out to calibrate the
        score on text that the dictionaries have not seen.

        Labels are deduplicated. Null, conflicting and unmatched labels are ignored, and an id with
        several texts uses the one that sorts last. If either class has fewer than two examples,
        every text scores the smoothed fraction of good labels. Very long examples are truncated
        to share the byte budget, so a class with any text gets a dictionary.
        """
        if min(max_training_bytes, dictionary_bytes) < 1:
            raise ValueError(
                "without any bytes to train or to fill, a dictionary would be empty"
            )
        labels = materialize(
            labels.filter(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
            .filter(F.col("label") == F.col("highest"))
            .join(documents.select("doc_id").distinct(), "doc_id")
            .select("doc_id", "label")
        )
        n_bad, n_good = labels.agg(
            *(F.count_if(F.col("label") == k) for k in (0, 1))
        ).first()
        prior = (n_good + 1) / (n_bad + n_good + 2)
        if min(n_bad, n_good, max_examples) < 2:
            return cls((b"", b""), (0.0, 0.0, 0.0, float(np.log(prior / (1 - prior)))))

        examples = _sample_examples(documents, labels, max_examples)
        training = examples.filter(F.col("draw") % 2 == 1)
        dictionaries = tuple(
            _train_dictionary(texts, dictionary_bytes)
            for texts in _collect_training_texts(training, max_training_bytes)
        )
        holdout = examples.filter(F.col("draw") % 2 == 0)
        rows = sorted(
            holdout.select("draw", "label", _features("text", dictionaries)).collect()
        )
        _, holdout_labels, features = map(np.array, zip(*rows))
        return cls(
            dictionaries, tuple(_calibrate(features, holdout_labels, prior).tolist())
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null is treated as empty text."""
        *weights, intercept = self.coefficients
        terms = F.zip_with(
            _features(text, self.dictionaries), F.lit(weights), lambda x, w: x * w
        )
        return (
            1 + F.tanh(F.aggregate(terms, F.lit(intercept), lambda acc, x: acc + x) / 2)
        ) / 2

    def keep(self, documents: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Filter to rows whose `text` scores at least `min_score`, preserving all columns."""
        return documents.filter(self.score("text") >= min_score)
