"""A persisted naive Bayes model, updated with new labelled reviews without recounting old quarters."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from termloom.functions.dates import utc_date
from termloom.operators.bayes.model import NaiveBayesModel
from termloom.operators.features import array_statistics
from termloom.runtime import files
from termloom.runtime.sizing import collect_bounded
from termloom.sources.datasets import deduplicate_reviews
from termloom.sources.store import KeyedTable
from termloom.sources.tables import read_table

_SCHEMA = (
    "is_class boolean, quarter date, term string, label int, n bigint, n_reviews bigint"
)
_KEYS = ["is_class", "quarter", "term", "label"]
_MAX_QUARTERS = 40_000


def _get_latest_counts(rows: GroupedData) -> DataFrame:
    """Return the latest counts per key. A quarter's counts only grow, so these are the maximums."""
    return rows.agg(F.max("n").alias("n"), F.max("n_reviews").alias("n_reviews"))


def _filter_by_arrival_quarter(
    reviews: DataFrame, quarter_start: datetime.date
) -> DataFrame:
    """Filter to one quarter with a range on `arrived_at`, so pushdown skips other row groups."""
    start = datetime.datetime.combine(
        quarter_start, datetime.time(), datetime.timezone.utc
    )
    end = (start + datetime.timedelta(days=92)).replace(day=1)
    return reviews.filter((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))


def _collect_quarter_sizes(sizes: DataFrame) -> dict[datetime.date, int]:
    return dict(sorted(collect_bounded(sizes, _MAX_QUARTERS, "quarters")))


class StoredReviewModel:
    """Term counts and class sizes per UTC quarter, stored in one table to keep them consistent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, _SCHEMA, _KEYS, _get_latest_counts)

    def merge(self, reviews: DataFrame) -> None:
        """Upsert counts for each quarter of labelled reviews that is new or has grown, oldest first.

        `reviews` may omit whole quarters, but must contain every review to date for those it covers.
        A quarter with fewer reviews than already counted raises, as new reviews could go undetected.
        """
        labelled = reviews.filter(F.col("label").isNotNull())
        quarter = F.trunc(utc_date("arrived_at"), "quarter")
        input_sizes = _collect_quarter_sizes(
            labelled.groupBy(quarter).agg(F.count_distinct("review_id"))
        )
        classes = self.table.read().filter(F.col("is_class"))
        stored_sizes = _collect_quarter_sizes(
            classes.groupBy("quarter").agg(F.sum("n_reviews"))
        )
        if incomplete := [
            day for day, size in input_sizes.items() if size < stored_sizes.get(day, 0)
        ]:
            raise ValueError(
                f"the quarter from {incomplete[0]} lacks reviews that were counted before"
            )
        for quarter_start, size in input_sizes.items():
            if size > stored_sizes.get(quarter_start, 0):
                self._count_quarter(
                    _filter_by_arrival_quarter(labelled, quarter_start),
                    quarter_start,
                    size,
                )

    def _count_quarter(
        self, reviews: DataFrame, quarter_start: datetime.date, size: int
    ) -> None:
        reviews = deduplicate_reviews(reviews)
        terms = array_statistics(reviews, F.col("tokens"), by=["label"]).select(
            F.lit(False).alias("is_class"),
            "term",
            "label",
            "n",
            F.col("df").alias("n_reviews"),
        )
        class_sizes = reviews.groupBy("label").count()
        rows = terms.union(
            class_sizes.select(F.lit(True), F.lit(""), "label", F.lit(0), "count")
        )
        self.table.append(
            rows.withColumn("quarter", F.lit(quarter_start)), f"{quarter_start}-{size}"
        )

    def term_counts(self) -> DataFrame:
        """Return `(term, label, n, n_reviews, last_batch)` for each observed term-label pair."""
        return (
            self.table.read()
            .filter(~F.col("is_class"))
            .groupBy("term", "label")
            .agg(
                F.sum("n").alias("n"),
                F.sum("n_reviews").alias("n_reviews"),
                F.max("quarter").alias("last_batch"),
            )
        )

    def class_sizes(self) -> DataFrame:
        """Return the number of reviews per class as `(label, n_docs)`."""
        sizes = self.table.read().filter(F.col("is_class"))
        return sizes.groupBy("label").agg(F.sum("n_reviews").alias("n_docs"))

    def classifier(self) -> NaiveBayesModel:
        return NaiveBayesModel.from_tables(self.class_sizes(), self.term_counts())


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge the reviews into the model in `output_dir` and return its term counts."""
    model = StoredReviewModel(spark, output_dir)
    model.merge(read_table(spark, input_dir, "reviews"))
    return model.term_counts()


def compact(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Compact the model that `run` stored in `input_dir`; later runs can use `output_dir`."""
    files.require_path_absent(spark, output_dir)
    StoredReviewModel(spark, input_dir).table.compact_into(output_dir, "compacted")
