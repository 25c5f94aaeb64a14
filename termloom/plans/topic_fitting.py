"""Queries that fit topic models to the papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import bigrams
from termloom.jobs import topic_holdout, topic_modelling
from termloom.jobs.resumable_topics import ResumableTopics
from termloom.operators.features import Vocabulary, term_bags
from termloom.operators.term_reports import merge_stems
from termloom.operators.text import collect_tokens
from termloom.operators.topics import nmf, reports, tuning
from termloom.operators.topics.inference import SavedTopics
from termloom.operators.topics.lda import TopicFeatures, TopicModel, TopicSettings
from termloom.operators.topics.passes import history_table
from termloom.plans.features import stem_groups
from termloom.runtime.partitioning import single_row_df
from termloom.runtime.workspace import (
    materialize,
    materialize_clustered,
    report_path,
    scratch_path,
    stage_as_parquet,
)
from termloom.sources.datasets import (
    PAPER_KEY,
    read_paper_terms,
    materialize_paper_bags,
)
from termloom.sources.tables import read_table


def _fit(bags: DataFrame) -> tuple[TopicModel, TopicFeatures]:
    settings = TopicSettings()
    features = TopicFeatures.fit(bags, PAPER_KEY, settings)
    return TopicModel.fit(features, settings), features


def lda_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics and return the top 50 terms of each by weight."""
    model, _ = _fit(materialize_paper_bags(spark, data_dir))
    return model.top_terms()


def lda_describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics and return one row per topic with its top 50 term indices and weights."""
    return reports.describe_topics(lda_fit(spark, data_dir))


def lda_fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics and return each topic's per-pass history, for checking convergence."""
    model, _ = _fit(materialize_paper_bags(spark, data_dir))
    return history_table(spark, model.history)


def lda_topic_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics and return each paper's topic mixture and dominant topic."""
    model, features = _fit(materialize_paper_bags(spark, data_dir))
    return model.assign(features).drop("n_terms")


def lda_topic_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics and report each topic's size and paper similarity, to evaluate the fit."""
    model, features = _fit(materialize_paper_bags(spark, data_dir))
    assignments = model.assign(features, keep_vectors=True)
    return reports.topic_separation(assignments).withColumnRenamed(
        "n_documents", "n_papers"
    )


def topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit topics from the raw text and return each paper's year, title and topic."""
    topics = lda_topic_mixture(spark, data_dir)
    joined = topics.join(read_table(spark, data_dir, "papers"), list(PAPER_KEY))
    return joined.select(*PAPER_KEY, "year", "title", "topic")


def lda_unseen_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and export a model with the latest year held out, then run inference on all papers."""
    keys = [*PAPER_KEY, "year"]
    settings = TopicSettings()
    bags = materialize_clustered(
        term_bags(read_paper_terms(spark, data_dir, keys), keys)
    )
    latest_year = bags.agg(F.max("year")).first()[0]
    is_holdout = F.coalesce(F.col("year") == F.lit(latest_year), F.lit(False))
    model = TopicModel.fit(
        TopicFeatures.fit(bags.filter(~is_holdout), keys, settings), settings
    )
    saved_model = SavedTopics.of(stage_as_parquet(model.to_table()))
    assignments = saved_model.infer_counted(
        bags.select(*keys, F.inline_outer("bag")), keys
    )
    return assignments.select(*keys, is_holdout.alias("unseen"), "mixture", "topic")


def topic_fit_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with every fifth paper held out; return the exported model and holdout assignments."""
    result = topic_holdout.run(spark, data_dir, scratch_path(spark, "topic-holdout"))
    null_idf = F.lit(None).cast("double")
    null_topic = F.lit(None).cast("int")
    terms = result.export.terms.table.select(
        F.lit("term"), "term", "idf", "weights", null_topic
    )
    prior_weights = F.lit(list(result.export.prior))
    prior = single_row_df(spark).select(
        F.lit("prior"), F.lit(""), null_idf, prior_weights, null_topic
    )
    paper_no = F.col("paper_no").cast("string")
    papers = result.unseen.select(
        F.lit("paper"), paper_no, null_idf, "mixture", "topic"
    )
    return (
        terms.union(prior).union(papers).toDF("kind", "item", "idf", "weights", "topic")
    )


def topic_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics to the delivered paper files; write assignments, topic table and top words."""
    output_dir = scratch_path(spark, "topics")
    rejected_dir = report_path(spark, "rejected")
    return topic_modelling.run(
        spark, data_dir, output_dir, rejected_dir=rejected_dir
    ).assignments


def topic_model_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model in one run, then reload it in a second to assign topics to papers."""
    work_dir = scratch_path(spark, "topic-stages")
    ResumableTopics(spark, data_dir, work_dir).fit()
    return ResumableTopics(spark, data_dir, work_dir).assign()


def lda_bigram_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics on unigrams and bigrams, so that phrases can rank among the top terms."""
    tokenized = collect_tokens(
        read_paper_terms(spark, data_dir), PAPER_KEY, "term", "terms"
    )
    ngrams = F.concat("terms", bigrams("terms"))
    model, _ = _fit(materialize(term_bags(tokenized, PAPER_KEY, ngrams)))
    return model.top_terms().drop("term_index")


def lda_stemmed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics after merging words that share a stem into their most frequent form."""
    groups = materialize(stem_groups(spark, data_dir))
    terms = merge_stems(read_paper_terms(spark, data_dir), groups)
    model, _ = _fit(materialize(term_bags(terms, PAPER_KEY)))
    return model.top_terms().drop("term_index")


def lda_topic_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the topic count: fit 5, 10 and 20 topics to the same features and score each topic."""
    scores = tuning.sweep_topic_counts(
        materialize_paper_bags(spark, data_dir), PAPER_KEY
    )
    return scores.withColumnRenamed("n_documents", "n_papers")


def lda_stop_word_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit with top terms shared by many topics as stop words; return each fit's top terms."""
    return tuning.refit_without_noise(
        materialize_paper_bags(spark, data_dir), PAPER_KEY
    ).leaders


def nmf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics by non-negative matrix factorisation (NMF) of the TF-IDF matrix."""
    bags = materialize_paper_bags(spark, data_dir)
    factors = nmf.factorise(bags, PAPER_KEY, Vocabulary.fit(bags))
    papers = factors.documents.select(
        F.lit("paper").alias("side"),
        F.col("paper_no").cast("string").alias("item"),
        "factors",
    )
    return papers.union(factors.terms.select(F.lit("term"), "term", "factors"))
