"""Evaluate a classifier on held-out documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.arrays import array_sum, elementwise_sum
from termloom.operators.bayes.classes import Classes, read_classes
from termloom.operators.bayes.model import NaiveBayesModel, explode_terms
from termloom.operators.lookup import Lookup
from termloom.operators.ranking import rounded_sort_key, top_rows_per_group
from termloom.runtime.concurrency import run_concurrently
from termloom.runtime.partitioning import single_row_df
from termloom.runtime.workspace import materialize


def _sum_over_training_slices(
    value: Column, keys: Sequence[str], earlier_only: bool
) -> Column:
    """Sum `value` by `keys` over each row's training slices: all others, or only earlier ones."""
    end = Window.currentRow if earlier_only else Window.unboundedFollowing
    window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, end)
    )
    return F.sum(value).over(window) - value


def _sum_training_counts(
    column: str, n_classes: int, keys: Sequence[str], earlier_only: bool
) -> Column:
    """Apply `_sum_over_training_slices` elementwise to an array of per-class counts."""
    sums = [
        _sum_over_training_slices(F.col(column)[i], keys, earlier_only)
        for i in range(n_classes)
    ]
    return F.array(*sums).cast("array<bigint>")


def _count_slice_terms(
    indexed: DataFrame, classes: Classes, earlier_only: bool
) -> DataFrame:
    """Count each slice's terms in the slice itself (`own`) and in its training set (`counts`)."""
    first_slice = F.min("slice").over(Window.partitionBy("term").orderBy("slice"))
    return (
        explode_terms(indexed, "tokens", "slice", "class_index")
        .groupBy("term", "slice")
        .agg(classes.tally().alias("own"))
        .withColumn(
            "counts", _sum_training_counts("own", len(classes), ["term"], earlier_only)
        )
        .withColumn("is_first", F.col("slice") == first_slice)
        .withColumn("is_known", F.array_max("counts") > 0)
    )


def _build_slice_models(
    class_sizes: DataFrame, terms: DataFrame, classes: Classes, earlier_only: bool
) -> DataFrame:
    """Return `(slice, n_documents, n_tokens, vocabulary_size)` for each slice's model."""
    n_classes = len(classes)
    indexed = class_sizes.select("slice", classes.index_of("label"), "count")
    document_counts = indexed.groupBy("slice").agg(
        classes.tally("count").alias("n_documents")
    )
    slice_totals = (
        terms.unionByName(document_counts, allowMissingColumns=True)
        .groupBy("slice")
        .agg(
            elementwise_sum("n_documents", n_classes).alias("n_documents"),
            elementwise_sum("own", n_classes).alias("n_tokens"),
            F.count_if("is_first").alias("n_first"),
            F.count_if(~F.col("is_known")).alias("n_unknown"),
        )
    )
    # Count distinct terms in this slice and its training set, then subtract those unseen in training.
    n_terms = _sum_over_training_slices(F.col("n_first"), [], earlier_only) + F.col(
        "n_first"
    )
    return slice_totals.select(
        "slice",
        _sum_training_counts("n_documents", n_classes, [], earlier_only).alias(
            "n_documents"
        ),
        _sum_training_counts("n_tokens", n_classes, [], earlier_only).alias("n_tokens"),
        (n_terms - F.col("n_unknown")).alias("vocabulary_size"),
    )


def _apply_slice_models(
    documents: DataFrame,
    key: str,
    classes: Classes,
    terms: DataFrame,
    models: DataFrame,
) -> DataFrame:
    weights = terms.select(
        "term", "slice", F.transform("counts", F.log1p).alias("weights")
    )
    tokens = documents.select(
        key, "slice", "label", F.explode_outer("tokens").alias("term")
    )
    weight_sums = (
        Lookup.of(weights, "term", "slice")
        .join(tokens)
        .groupBy(key, "slice", "label")
        .agg(
            F.count("weights").alias("n_known"),
            elementwise_sum("weights", len(classes)).alias("evidence"),
        )
    )

    def score_class(n_documents: Column, index: Column) -> Column:
        denominator = F.greatest(
            F.col("n_tokens")[index] + F.col("vocabulary_size"), F.lit(1)
        )
        log_likelihood = F.col("evidence")[index] - F.col("n_known") * F.log(
            denominator
        )
        return F.when(
            n_documents > 0, F.log(n_documents / F.col("n_train")) + log_likelihood
        )

    model_stats = models.withColumn("n_train", array_sum("n_documents").cast("bigint"))
    scored = (
        Lookup.of(model_stats.filter(F.col("n_train") > 0), "slice")
        .join(weight_sums, "inner")
        .withColumn("scores", F.transform("n_documents", score_class))
    )
    predicted, _ = classes.winner("scores")
    return scored.select(key, "slice", "label", "n_train", predicted.alias("predicted"))


def predict_held_out(
    documents: DataFrame, key: str, slice_expr: Column, earlier_only: bool
) -> DataFrame:
    """Classify each slice of labelled documents with a model trained on other or earlier slices.

    Return `(key, slice, label, n_train, predicted)`, omitting slices with no training data. Counts
    are additive, so the corpus is aggregated once. Each slice's model, including its classes and
    vocabulary, is then derived from sums over windows with one row per slice.
    """
    labelled = documents.filter(F.col("label").isNotNull()).withColumn(
        "slice", slice_expr
    )
    class_sizes = materialize(labelled.groupBy("slice", "label").count())
    classes, _ = read_classes(class_sizes.groupBy("label").sum("count"))
    indexed = labelled.select("slice", classes.index_of("label"), "tokens")
    terms = materialize(_count_slice_terms(indexed, classes, earlier_only))
    models = materialize(_build_slice_models(class_sizes, terms, classes, earlier_only))
    return _apply_slice_models(labelled, key, classes, terms.filter("is_known"), models)


def cross_validate(documents: DataFrame, key: str, n_folds: int = 5) -> DataFrame:
    """Return a confusion matrix per fold as `(fold, label, predicted, n)` rows.

    Folds are assigned by the integer `key` modulo `n_folds`.
    """
    folds = F.pmod(key, F.lit(n_folds)).cast("int")
    predictions = predict_held_out(documents, key, folds, earlier_only=False)
    grouped = predictions.groupBy(F.col("slice").alias("fold"), "label", "predicted")
    return grouped.agg(F.count("*").alias("n"))


def backtest(documents: DataFrame, key: str, period: Column) -> DataFrame:
    """Return `(period, n_train, n_test, n_correct, accuracy)`, training on all earlier periods."""
    return (
        predict_held_out(documents, key, period, earlier_only=True)
        .groupBy(F.col("slice").alias("period"), "n_train")
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
    )


def precision_recall(predictions: DataFrame, classes: Classes) -> DataFrame:
    """Compute per-class precision and recall from `(label, predicted)` rows.

    A metric is null when its denominator is zero.
    """
    confusion = predictions.groupBy(F.col("label").alias("actual"), "predicted").count()
    exploded_label = F.explode(F.array_distinct(F.array("actual", "predicted")))
    labels = single_row_df(confusion.sparkSession).select(
        F.explode(classes.as_array()).alias("label")
    )
    is_actual, is_predicted = (
        F.col(name) == F.col("label") for name in ("actual", "predicted")
    )

    def sum_counts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        labels.join(confusion.withColumn("label", exploded_label), "label", "left")
        .groupBy("label")
        .agg(
            sum_counts(is_actual).alias("n_actual"),
            sum_counts(is_predicted).alias("n_predicted"),
            sum_counts(is_actual & is_predicted).alias("n_correct"),
        )
        .withColumn("precision", F.try_divide("n_correct", "n_predicted"))
        .withColumn("recall", F.try_divide("n_correct", "n_actual"))
    )


def compare_variants(training: DataFrame, held_out: DataFrame, key: str) -> DataFrame:
    """Compare precision and recall for multinomial and binary naive Bayes.

    `binary` deduplicates each document's tokens in training only; `binary_both` also does so at
    prediction time.
    """
    multinomial, binary = run_concurrently(
        training.sparkSession,
        lambda: NaiveBayesModel.train(training),
        lambda: NaiveBayesModel.train(training, binary=True),
    )

    def evaluate(variant: str, model: NaiveBayesModel, dedupe: bool) -> DataFrame:
        predictions = model.predict(held_out, [key, "label"], dedupe)
        metrics = precision_recall(predictions, model.classes)
        return metrics.select(F.lit(variant).alias("variant"), "*")

    return (
        evaluate("multinomial", multinomial, dedupe=False)
        .union(evaluate("binary", binary, dedupe=False))
        .union(evaluate("binary_both", binary, dedupe=True))
    )


def informative_terms(model: NaiveBayesModel, k: int = 25) -> DataFrame:
    """Return `(label, rank, term, n, log_ratio)` for the k most discriminative terms per class."""
    sort_keys = [rounded_sort_key("log_ratio").desc(), "term"]
    return top_rows_per_group(model.log_ratios(), ["label"], sort_keys, k)
