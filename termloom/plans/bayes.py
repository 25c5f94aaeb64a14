"""Queries that train, apply and evaluate naive Bayes classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.dates import utc_date
from termloom.functions.text import extract_lowercase_words
from termloom.jobs import review_model
from termloom.jobs.classification import classify_reviews
from termloom.operators.bayes import evaluation, semi_supervised
from termloom.operators.bayes.model import NaiveBayesModel
from termloom.runtime.partitioning import repartition_if_small
from termloom.runtime.workspace import materialize_clustered, scratch_path
from termloom.sources.datasets import (
    PAPER_KEY,
    REVIEW_KEY,
    read_paper_terms,
    read_reviews,
)
from termloom.sources.tables import read_table

POSITIVE = 1
BOUNDED_MODEL_TERMS = 50_000


def _is_held_out(key: str) -> Column:
    """Return a predicate selecting the 20% of rows held out as the test set."""
    return F.col(key) % 5 == 0


def _train_sentiment_model(
    spark: SparkSession, data_dir: str, binary: bool = False
) -> NaiveBayesModel:
    return NaiveBayesModel.train(read_reviews(spark, data_dir), binary=binary)


def _read_unlabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir).filter(F.isnull("label"))


def nb_language_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the raw documents and predict the language of the held-out 20%."""
    documents = read_table(spark, data_dir, "documents")
    train_df, test_df = (
        repartition_if_small(documents.filter(predicate)).withColumn(
            "tokens", extract_lowercase_words("text")
        )
        for predicate in (~_is_held_out("doc_id"), _is_held_out("doc_id"))
    )
    return NaiveBayesModel.train(train_df, label="lang").predict(
        test_df, ["doc_id", "lang"]
    )


def naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled reviews' word counts and classify every unlabelled review."""
    return classify_reviews(read_table(spark, data_dir, "reviews")).predictions


def binary_naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on word presence in the labelled reviews and classify every unlabelled review."""
    return classify_reviews(
        read_table(spark, data_dir, "reviews"), binary=True
    ).predictions


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all reviews, including labelled ones, to help detect labelling errors."""
    reviews = read_reviews(spark, data_dir)
    return NaiveBayesModel.train(reviews).predict(reviews, [*REVIEW_KEY, "label"])


def binary_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all reviews, including labelled ones, with the binary (word presence) model."""
    reviews = read_reviews(spark, data_dir)
    return NaiveBayesModel.train(reviews, binary=True).predict(
        reviews, [*REVIEW_KEY, "label"]
    )


def nb_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, unsmoothed log prior and smoothing denominator of each class."""
    return _train_sentiment_model(spark, data_dir).priors()


def nb_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's likelihood denominator: its token count plus the vocabulary size."""
    return nb_class_priors(spark, data_dir).select("label", "denominator")


def nb_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct tokens of the labelled reviews."""
    return _train_sentiment_model(spark, data_dir).vocabulary()


def nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and smoothed log-likelihood of every vocabulary term in every class."""
    return _train_sentiment_model(spark, data_dir).likelihoods()


def binary_nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `nb_train` table for the binary model, which counts a term once per review."""
    return _train_sentiment_model(spark, data_dir, binary=True).likelihoods()


def nb_class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nonzero term counts per class, the model's sparse representation."""
    return nb_train(spark, data_dir).filter(F.col("n") > 0).select("term", "label", "n")


def smoothed_count_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-one (Laplace) smoothed counts for all term-class pairs, including unseen ones."""
    return nb_train(spark, data_dir).select(
        "term", "label", (F.col("n") + 1).alias("smoothed")
    )


def nb_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-likelihoods summed during scoring, one per term and class."""
    return nb_train(spark, data_dir).drop("n")


def known_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unlabelled review's in-vocabulary tokens and out-of-vocabulary token count."""
    return _train_sentiment_model(spark, data_dir).known_tokens(
        _read_unlabelled_reviews(spark, data_dir), REVIEW_KEY
    )


def nb_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlabelled review against every class to expose low-margin predictions."""
    return _train_sentiment_model(spark, data_dir).score(
        _read_unlabelled_reviews(spark, data_dir), REVIEW_KEY
    )


def nb_informative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 25 most informative tokens for each class."""
    return evaluation.informative_terms(_train_sentiment_model(spark, data_dir))


def nb_bounded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabelled reviews with at most 50,000 token weights per class."""
    model = _train_sentiment_model(spark, data_dir).pruned(BOUNDED_MODEL_TERMS)
    return model.predict(_read_unlabelled_reviews(spark, data_dir), REVIEW_KEY).drop(
        "log_score"
    )


def nb_semi_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the classifier with soft labels for the unlabelled reviews, then classify them."""
    unlabelled = _read_unlabelled_reviews(spark, data_dir)
    model = semi_supervised.refine(
        _train_sentiment_model(spark, data_dir), unlabelled, REVIEW_KEY
    )
    return semi_supervised.predict_with_confidence(model, unlabelled, REVIEW_KEY)


def nb_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the labelled reviews into a stored model in quarterly batches and return its counts."""
    return review_model.run(spark, data_dir, scratch_path(spark, "review-model"))


def nb_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return a confusion matrix per fold."""
    confusion_counts = evaluation.cross_validate(
        read_reviews(spark, data_dir), "review_id"
    )
    return confusion_counts.withColumnRenamed("n", "n_reviews")


def nb_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate accuracy on each month's labelled reviews, training on all earlier months."""
    month = F.trunc(utc_date("arrived_at"), "month")
    accuracy = evaluation.backtest(read_reviews(spark, data_dir), "review_id", month)
    return accuracy.withColumnRenamed("period", "month_start")


def nb_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare multinomial and binary naive Bayes by precision and recall on held-out reviews."""
    labelled = read_reviews(spark, data_dir).filter(F.col("label").isNotNull())
    is_held_out = _is_held_out("review_id")
    train_df = labelled.filter(~is_held_out)
    test_df = labelled.filter(is_held_out)
    return evaluation.compare_variants(train_df, test_df, "review_id")


def film_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's share of positive reviews, filling missing labels with predictions."""
    reviews = read_reviews(spark, data_dir)
    film_reviews = reviews.filter(F.col("film_id").isNotNull())
    return (
        NaiveBayesModel.train(reviews)
        .fill_labels(film_reviews, [*REVIEW_KEY, "film_id"])
        .groupBy("film_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(F.isnull("label")).alias("n_unlabelled"),
            F.count_if(F.col("assigned") == POSITIVE).alias("n_positive"),
        )
        .withColumn("positive_share", F.col("n_positive") / F.col("n_reviews"))
    )


def nb_paper_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each paper's year from its terms, to impute missing years and find suspect ones."""
    keys = [*PAPER_KEY, "year"]
    terms = read_paper_terms(spark, data_dir, keys)
    papers = materialize_clustered(
        terms.groupBy(*keys).agg(F.collect_list("term").alias("tokens"))
    )
    predictions = NaiveBayesModel.train(papers, label="year").predict(papers, keys)
    return predictions.withColumnRenamed("predicted", "predicted_year")
