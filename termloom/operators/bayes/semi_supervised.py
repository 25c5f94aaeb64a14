"""Semi-supervised Naive Bayes training with expectation-maximisation (Nigam et al., 2000)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import softmax, elementwise_sum
from termloom.functions.text import drop_null_tokens
from termloom.operators.bayes.model import NaiveBayesModel
from termloom.runtime.partitioning import cluster_by
from termloom.runtime.workspace import cached, materialize


def posteriors(
    model: NaiveBayesModel, documents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each document's class probabilities as `(keys, posterior)`."""
    return model.score_arrays(documents, keys).select(
        *keys, softmax("scores").alias("posterior")
    )


def _retrain(
    supervised: NaiveBayesModel,
    model: NaiveBayesModel,
    documents: DataFrame,
    keys: Sequence[str],
) -> NaiveBayesModel:
    """Run one EM step, adding counts weighted by `model`'s posteriors to the supervised counts."""
    n_classes = len(supervised.classes)
    weighted = documents.join(
        posteriors(model, documents, keys).hint("shuffle_hash"), list(keys)
    )
    # Append a null sentinel term to each document; its counts sum to the total weight per class.
    terms = F.explode(
        F.array_append(drop_null_tokens("tokens"), F.lit(None).cast("string"))
    )
    soft_counts = weighted.select(terms, "posterior", F.lit(False))
    total_counts = materialize(
        supervised.counts.table.withColumn("in_vocabulary", F.lit(True))
        .union(soft_counts)
        .groupBy("term")
        .agg(
            elementwise_sum("counts", n_classes).alias("counts"),
            F.max("in_vocabulary").alias("kept"),
        )
        .filter(F.col("kept") | F.isnull("term"))
        .drop("kept")
    )
    class_weights = (
        total_counts.filter(F.isnull("term"))
        .agg(elementwise_sum("counts", n_classes))
        .first()[0]
    )
    n_documents = [
        n + weight for n, weight in zip(supervised.n_documents, class_weights)
    ]
    return NaiveBayesModel.of(
        supervised.classes, n_documents, total_counts.dropna(subset=["term"])
    )


def refine(
    supervised: NaiveBayesModel,
    unlabelled: DataFrame,
    keys: Sequence[str],
    iterations: int = 5,
) -> NaiveBayesModel:
    """Run `iterations` EM steps on soft labels, keeping the supervised classes and vocabulary."""
    if not supervised.classes:
        return supervised
    model = supervised
    # Partition by document key once to avoid shuffling the documents in every iteration.
    with cached(cluster_by(unlabelled.select(*keys, "tokens"), keys)) as documents:
        for _ in range(iterations):
            model = _retrain(supervised, model, documents, keys)
    return model


def predict_with_confidence(
    model: NaiveBayesModel, documents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the most probable class and its posterior as `(keys, predicted, confidence)`."""
    predicted, confidence = model.classes.winner("posterior")
    scored = posteriors(model, documents, keys).filter(F.lit(len(model.classes) > 0))
    return scored.select(
        *keys, predicted.alias("predicted"), confidence.alias("confidence")
    )
