"""Queries that run a streaming job on all available input and return its stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.runtime.workspace import scratch_path
from termloom.streaming import feeds


def _process_backlog(
    feed: feeds.FeedFactory, spark: SparkSession, data_dir: str
) -> DataFrame:
    job, stream = feed(spark, data_dir, scratch_path(spark, "stream"))
    return job.catch_up(stream)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming paper files into a cleaned table, processing each file exactly once."""
    return _process_backlog(feeds.paper_ingest, spark, data_dir)


def stream_institution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update authorship and paper counts per institution as author rows arrive."""
    return _process_backlog(feeds.institution_counts, spark, data_dir)


def stream_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update term counts and IDF weights as papers arrive."""
    return _process_backlog(feeds.term_statistics, spark, data_dir)


def stream_topic_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming paper its dominant topic using the saved model."""
    return _process_backlog(feeds.topic_assignment, spark, data_dir)


def stream_topic_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved topic model on each micro-batch of papers and return the latest version."""
    return _process_backlog(feeds.topic_model_update, spark, data_dir)


def stream_nb_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled reviews as they arrive, deduplicating redelivered records."""
    return _process_backlog(feeds.review_classifier, spark, data_dir)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming reviews by posting date and sentiment, quarantining late arrivals."""
    return _process_backlog(feeds.daily_sentiment, spark, data_dir)


def stream_viterbi_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each sequence's Viterbi path, handling late, duplicate and out-of-order words."""
    return _process_backlog(feeds.path_tracker, spark, data_dir)
