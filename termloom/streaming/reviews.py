"""Streaming jobs that classify reviews with a pretrained model."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from termloom.functions.dates import utc_date
from termloom.operators.bayes.model import NaiveBayesModel
from termloom.runtime.restarts import write_once
from termloom.runtime.workspace import materialize
from termloom.sources.datasets import REVIEW_KEY, deduplicate_reviews
from termloom.sources.store import StoredTable
from termloom.sources.tables import SCHEMAS
from termloom.streaming.base import StreamJob, unseen, week_partition


def _get_new_reviews(batch_df: DataFrame, processed_table: StoredTable) -> DataFrame:
    # A redelivered review keeps its original arrival time, so it maps to the same partition.
    return unseen(deduplicate_reviews(batch_df), processed_table, REVIEW_KEY)


def model_folder(output_dir: str) -> str:
    """Return the directory that stores the classifier the job was started with."""
    return f"{output_dir}/model"


class _ClassifyingJob(StreamJob):
    def __init__(
        self, spark: SparkSession, output_dir: str, model: NaiveBayesModel
    ) -> None:
        super().__init__(spark, output_dir)
        self.model = model

    def _compact_state(self, output_dir: str) -> None:
        super()._compact_state(output_dir)
        write_once(self.spark, model_folder(output_dir), self.model.save)


class ReviewClassifier(_ClassifyingJob):
    """Appends one prediction per unlabelled review, even with late or duplicate deliveries."""

    def __init__(
        self, spark: SparkSession, output_dir: str, model: NaiveBayesModel
    ) -> None:
        super().__init__(spark, output_dir, model)
        schema = "review_id bigint, film_id bigint, arrived_at timestamp, predicted int"
        self.predictions = self.table(
            "predictions", schema, week_partition("arrived_at")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reviews = _get_new_reviews(batch_df.filter(F.isnull("label")), self.predictions)
        predictions = self.model.predict(
            reviews, [*REVIEW_KEY, "film_id", "arrived_at"]
        )
        self.predictions.append(predictions, batch_id)

    def result(self) -> DataFrame:
        return self.predictions.read()


def _sum_counts(rows: GroupedData) -> DataFrame:
    return rows.agg(F.sum("n_reviews").alias("n_reviews"))


class DailySentiment(_ClassifyingJob):
    """Counts reviews by UTC posting date and sentiment, routing late and undated ones to `late`.

    Lateness is the delay between a review's posting and arrival times. Unlike a watermark, it does
    not depend on other reviews or on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: NaiveBayesModel,
        max_delay: datetime.timedelta = datetime.timedelta(hours=48),
    ) -> None:
        super().__init__(spark, output_dir, model)
        self.max_delay = max_delay
        schema = "posted_on date, sentiment int, n_reviews bigint"
        keys = ["posted_on", "sentiment"]
        self.counts = self.keyed_table("counts", schema, keys, _sum_counts)
        self.late = self.table("late", SCHEMAS["reviews"])
        seen_schema = "review_id bigint, arrived_at timestamp"
        self.seen = self.table("seen", seen_schema, week_partition("arrived_at"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reviews = materialize(_get_new_reviews(batch_df, self.seen))
        delay = F.unix_micros("arrived_at") - F.unix_micros("posted_at")
        is_on_time = (
            delay <= self.max_delay // datetime.timedelta(microseconds=1)
        ).eqNullSafe(True)
        classified_df = self.model.fill_labels(
            reviews.filter(is_on_time), [*REVIEW_KEY, "posted_at"]
        )
        increments = classified_df.filter(F.col("assigned").isNotNull()).select(
            utc_date("posted_at").alias("posted_on"),
            F.col("assigned").alias("sentiment"),
            F.lit(1).alias("n_reviews"),
        )
        self.counts.append(increments, batch_id)
        self.late.append(reviews.filter(~is_on_time), batch_id)
        # Write `seen` last, so that a replayed batch detects the same new reviews.
        self.seen.append(reviews, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
