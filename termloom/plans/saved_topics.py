"""Queries that describe the saved topic model and apply it to the papers."""

from __future__ import annotations

from pyspark.ml import functions as vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs import related_papers
from termloom.operators.lookup import Lookup
from termloom.operators.profiling import affiliations
from termloom.operators.text import term_counts
from termloom.operators.topics import reports
from termloom.runtime.workspace import materialize, scratch_path
from termloom.sources import csv
from termloom.sources.datasets import (
    PAPER_KEY,
    select_paper_documents,
    read_lexicon,
    read_paper_terms,
    read_saved_topics,
    materialize_paper_bags,
)
from termloom.sources.tables import read_table

# Noise tokens found in the saved model's topics only after training.
LATE_STOP_WORDS = ("et", "al", "cid", "arXiv")


def _infer_mixtures(spark: SparkSession, data_dir: str, *carried: str) -> DataFrame:
    keys = [*PAPER_KEY, *carried]
    return read_saved_topics(spark, data_dir).infer(
        read_paper_terms(spark, data_dir, keys), keys
    )


def _describe_saved_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = reports.topic_terms(
        read_table(spark, data_dir, "topic_model"), first_topic=0
    )
    return reports.describe_topics(reports.top_terms_by_weight(terms, 50))


def topic_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top 20 words, excluding single characters and `LATE_STOP_WORDS`."""
    terms = reports.topic_terms(read_table(spark, data_dir, "topic_model"))
    return reports.top_words(terms, exclude=LATE_STOP_WORDS)


def topic_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each topic's top 50 terms by weight to a single CSV file and read it back."""
    path = scratch_path(spark, "topic-table")
    csv.write_topic_table(_describe_saved_topics(spark, data_dir), path)
    return csv.read_topic_table(spark, path)


def infer_topic_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each paper's topic mixture without refitting and flag the dominant topic."""
    return reports.topic_shares(_infer_mixtures(spark, data_dir), PAPER_KEY)


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's dominant topic (1-based), or null if it has no in-vocabulary terms."""
    return _infer_mixtures(spark, data_dir).drop("mixture")


def vector_to_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the topic mixtures per year as MLlib vectors and convert each mean to an array."""
    mixtures = _infer_mixtures(spark, data_dir, "year").dropna(subset=["year", "topic"])
    mean = Summarizer.mean(vectors.array_to_vector(F.col("mixture")))
    return mixtures.groupBy("year").agg(vectors.vector_to_array(mean).alias("mixture"))


def topic_term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the topic table's term indices to words and add each word's corpus frequency."""
    vocabulary = read_table(spark, data_dir, "topic_model")
    terms = reports.resolve_terms(_describe_saved_topics(spark, data_dir), vocabulary)
    documents = select_paper_documents(read_table(spark, data_dir, "papers"))
    counts = term_counts(documents, read_lexicon(spark, data_dir))
    frequency = F.coalesce("n", F.lit(0)).alias("n")
    return terms.join(counts, "term", "left").select(*terms.columns, frequency)


def topics_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of papers across topics for each year."""
    mixtures = _infer_mixtures(spark, data_dir, "year").dropna(subset=["year"])
    return reports.topics_per_group(mixtures, "year").withColumnRenamed(
        "n_documents", "n_papers"
    )


def topic_top_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most representative papers for each topic."""
    top_papers = materialize(
        reports.top_documents(_infer_mixtures(spark, data_dir), "paper_no")
    )
    titles = read_table(spark, data_dir, "papers").select("paper_no", "year", "title")
    with_titles = Lookup.of(top_papers, "paper_no").join(titles, "inner")
    return with_titles.select("topic", "rank", "paper_no", "year", "title", "share")


def institution_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean topic mixture of each institution's papers."""
    model = read_saved_topics(spark, data_dir)
    keys = [*PAPER_KEY, "source_id"]
    mixtures = model.infer(read_paper_terms(spark, data_dir, keys), keys)
    owners = affiliations(read_table(spark, data_dir, "authors"))
    profiles = reports.owner_profiles(
        mixtures, owners, "source_id", "institution", model.n_topics
    )
    return profiles.withColumnRenamed("n_documents", "n_papers")


def distinct_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct assigned topics, overall and per year."""
    counts = reports.distinct_topics(_infer_mixtures(spark, data_dir, "year"), "year")
    return counts.withColumnRenamed("n_documents", "n_papers")


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's coherence from its top 10 terms that occur in the papers."""
    model = read_saved_topics(spark, data_dir)
    bags = materialize_paper_bags(spark, data_dir)
    corpus_terms = bags.select(F.explode("bag.term").alias("term")).distinct()
    terms = reports.topic_terms(
        model.terms.table.join(corpus_terms, "term", "left_semi")
    )
    scores = reports.coherence(
        reports.top_terms_by_weight(terms, 10), ["topic"], bags, PAPER_KEY
    )
    all_topics = reports.topic_terms(model.terms.table).select("topic").distinct()
    return all_topics.join(scores, "topic", "left").select(
        "topic",
        F.coalesce("top_terms", F.array()).alias("top_terms"),
        F.coalesce("coherence", F.lit(0.0)).alias("coherence"),
    )


def topic_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's perplexity on the papers, overall and per year, to detect drift."""
    model = read_saved_topics(spark, data_dir)
    keys = [*PAPER_KEY, "year"]
    likelihoods = model.likelihoods(read_paper_terms(spark, data_dir, keys), keys)
    return reports.perplexity(likelihoods, "year").withColumnRenamed(
        "n_documents", "n_papers"
    )


def related_papers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each paper's 10 nearest neighbors by topic mixture."""
    return related_papers.run(spark, data_dir, scratch_path(spark, "related-papers"))
