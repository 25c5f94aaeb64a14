"""Train a classifier on labelled reviews and classify the unlabelled ones in a single call."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.bayes.model import NaiveBayesModel
from termloom.runtime import files
from termloom.sources.datasets import REVIEW_KEY, deduplicate_reviews
from termloom.sources.tables import read_table


@dataclass(frozen=True)
class Classification:
    """The trained model and its `(review_id, predicted, log_score)` predictions."""

    model: NaiveBayesModel
    predictions: DataFrame


def classify_reviews(reviews: DataFrame, binary: bool = False) -> Classification:
    """Deduplicate reviews, train a model and classify the unlabelled reviews."""
    deduped = deduplicate_reviews(reviews)
    model = NaiveBayesModel.train(deduped, binary=binary)
    return Classification(
        model, model.predict(deduped.filter(F.isnull("label")), REVIEW_KEY)
    )


def run(
    spark: SparkSession, input_dir: str, output_dir: str, binary: bool = False
) -> DataFrame:
    """Write `priors`, `likelihoods`, `vocabulary` and `predictions` to a new output directory."""
    files.require_path_absent(spark, output_dir)
    result = classify_reviews(read_table(spark, input_dir, "reviews"), binary)
    result.model.priors().write.parquet(f"{output_dir}/priors")
    result.model.likelihoods().write.parquet(f"{output_dir}/likelihoods")
    result.model.vocabulary().write.parquet(f"{output_dir}/vocabulary")
    result.predictions.write.parquet(f"{output_dir}/predictions")
    return spark.read.parquet(f"{output_dir}/predictions")
