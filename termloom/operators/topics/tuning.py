"""Tuning of the topic count and stop word list through repeated fits."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import lower_case
from termloom.operators.topics.lda import TopicFeatures, TopicModel, TopicSettings
from termloom.operators.topics.reports import coherence
from termloom.runtime.concurrency import run_concurrently

logger = logging.getLogger(__name__)


def sweep_topic_counts(
    bags: DataFrame,
    keys: Sequence[str],
    topic_counts: Sequence[int] = (5, 10, 20),
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Fit one model per topic count and return `(k, topic, top_terms, coherence, n_documents)`.

    Features are built once. The fits run concurrently because each one leaves the cluster idle
    between passes.
    """
    features = TopicFeatures.fit(bags, keys, settings)
    fit_tasks = [
        partial(TopicModel.fit, features, replace(settings, n_topics=k))
        for k in topic_counts
    ]
    models = dict(zip(topic_counts, run_concurrently(bags.sparkSession, *fit_tasks)))
    top_terms = [
        model.top_terms(10).withColumn("k", F.lit(k)) for k, model in models.items()
    ]
    assignments = [
        model.assign(features).select(
            F.lit(k).alias("k"), (F.col("topic") - 1).alias("topic")
        )
        for k, model in models.items()
    ]
    topic_sizes = reduce(DataFrame.union, assignments).groupBy("k", "topic").count()
    scores = coherence(reduce(DataFrame.union, top_terms), ["k", "topic"], bags, keys)
    n_documents = F.coalesce("count", F.lit(0)).alias("n_documents")
    return scores.join(topic_sizes, ["k", "topic"], "left").select(
        *scores.columns, n_documents
    )


def _find_noise_words(top_terms: DataFrame, min_topics: int) -> list[str]:
    """Return lowercased top terms that are one character long or in at least `min_topics` topics."""
    word = lower_case("term").alias("word")
    topics_per_word = top_terms.groupBy(word).agg(
        F.count_distinct("topic").alias("n_topics")
    )
    noise_words = topics_per_word.filter(
        (F.col("n_topics") >= min_topics) | (F.length("word") == 1)
    )
    return sorted(row.word for row in noise_words.collect())


@dataclass(frozen=True)
class RefitResult:
    """History and outcome of the stop word tuning loop."""

    leaders: (
        DataFrame  # top terms per fit: (fit, topic, rank, term, weight, noise, stopped)
    )
    stop_words: list[str]  # stop words added by the loop, in insertion order
    remaining_noise: list[
        str
    ]  # noise words in the last fit; empty if the loop converged


def refit_without_noise(
    bags: DataFrame,
    keys: Sequence[str],
    settings: TopicSettings = TopicSettings(),
    max_refits: int = 2,
    n_top_terms: int = 20,
    min_topics: int = 3,
) -> RefitResult:
    """Fit, then refit with noisy top terms as stop words until none remain or `max_refits` is hit.

    The result's `leaders` lists the top terms of each fit, numbered from 0. `noise` flags the
    uninformative terms, and `stopped` flags those added to the stop words for the next fit.
    """
    fit_history, stop_words = [], []
    for fit_index in range(max_refits + 1):
        model = TopicModel.fit(
            TopicFeatures.fit(bags, keys, settings, stop_words), settings
        )
        top_terms = model.top_terms(n_top_terms).drop("term_index")
        noise_words = _find_noise_words(top_terms, min_topics)
        is_noise = lower_case("term").isin(*noise_words)
        flags = {"noise": is_noise, "stopped": is_noise & F.lit(fit_index < max_refits)}
        fit_history.append(
            top_terms.select(F.lit(fit_index).alias("fit"), "*").withColumns(flags)
        )
        if not noise_words or fit_index == max_refits:
            break
        stop_words += noise_words
    if noise_words:
        logger.warning(
            "After %d refits, topics are still led by %s",
            max_refits,
            ", ".join(noise_words),
        )
    return RefitResult(reduce(DataFrame.union, fit_history), stop_words, noise_words)
