"""Factories that build each streaming job and its input stream from a data directory."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.bayes.model import NaiveBayesModel
from termloom.runtime.restarts import write_once
from termloom.sources.datasets import (
    read_lexicon,
    read_reviews,
    read_saved_topics,
    read_tagger,
)
from termloom.sources.deliveries import stream_deliveries
from termloom.sources.tables import stream_table
from termloom.streaming.base import StreamJob
from termloom.streaming.ingest import InstitutionCounts, PaperIngest
from termloom.streaming.papers import TermStatistics, TopicAssignment, TopicModelUpdate
from termloom.streaming.reviews import DailySentiment, ReviewClassifier, model_folder
from termloom.streaming.tagging import ViterbiPathTracker


class Feed(NamedTuple):
    """A streaming job and its input stream."""

    job: StreamJob
    stream: DataFrame


FeedFactory = Callable[[SparkSession, str, str], Feed]


def paper_ingest(spark: SparkSession, data_dir: str, output_dir: str) -> Feed:
    return Feed(PaperIngest(spark, output_dir), stream_deliveries(spark, data_dir))


def institution_counts(spark: SparkSession, data_dir: str, output_dir: str) -> Feed:
    return Feed(
        InstitutionCounts(spark, output_dir), stream_table(spark, data_dir, "authors")
    )


def term_statistics(spark: SparkSession, data_dir: str, output_dir: str) -> Feed:
    job = TermStatistics(spark, output_dir, read_lexicon(spark, data_dir))
    return Feed(job, stream_table(spark, data_dir, "papers"))


def topic_assignment(spark: SparkSession, data_dir: str, output_dir: str) -> Feed:
    lexicon = read_lexicon(spark, data_dir)
    model = read_saved_topics(spark, data_dir)
    job = TopicAssignment(spark, output_dir, lexicon, model)
    return Feed(job, stream_table(spark, data_dir, "papers"))


def topic_model_update(spark: SparkSession, data_dir: str, output_dir: str) -> Feed:
    lexicon = read_lexicon(spark, data_dir)
    model = read_saved_topics(spark, data_dir)
    job = TopicModelUpdate(spark, output_dir, lexicon, model)
    return Feed(job, stream_table(spark, data_dir, "papers"))


def _load_or_train_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> NaiveBayesModel:
    """Train on the first run and reload afterwards, so predictions are stable across restarts."""

    def train_and_save(path: str) -> None:
        NaiveBayesModel.train(read_reviews(spark, data_dir)).save(path)

    return NaiveBayesModel.load(
        spark, write_once(spark, model_folder(output_dir), train_and_save)
    )


def review_classifier(spark: SparkSession, data_dir: str, output_dir: str) -> Feed:
    job = ReviewClassifier(
        spark, output_dir, _load_or_train_sentiment_model(spark, data_dir, output_dir)
    )
    return Feed(job, stream_table(spark, data_dir, "reviews"))


def daily_sentiment(spark: SparkSession, data_dir: str, output_dir: str) -> Feed:
    job = DailySentiment(
        spark, output_dir, _load_or_train_sentiment_model(spark, data_dir, output_dir)
    )
    return Feed(job, stream_table(spark, data_dir, "reviews"))


def path_tracker(spark: SparkSession, data_dir: str, output_dir: str) -> Feed:
    job = ViterbiPathTracker(spark, output_dir, read_tagger(spark, data_dir))
    return Feed(job, stream_table(spark, data_dir, "observations"))
