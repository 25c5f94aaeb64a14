"""Vocabulary and term weight queries over the papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import bigrams, tokenize
from termloom.operators import features, sketches, term_reports, text
from termloom.runtime.partitioning import repartition_if_small
from termloom.sources.datasets import (
    PAPER_KEY,
    select_paper_documents,
    read_lexicon,
    read_paper_terms,
    materialize_paper_bags,
)
from termloom.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_paper_documents(read_table(spark, data_dir, "papers"))


def _read_dated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_paper_documents(
        read_table(spark, data_dir, "papers").dropna(subset=["year"]), ["year"]
    )


def _count_terms_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon = read_lexicon(spark, data_dir)
    return text.term_counts(
        _read_dated_documents(spark, data_dir), lexicon, by=["year"]
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed vocabulary of the 50,000 most frequent terms."""
    counts = text.term_counts(
        _read_documents(spark, data_dir), read_lexicon(spark, data_dir)
    )
    return features.fit_vocabulary(counts)


def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed vocabulary of the 50,000 most frequent bigrams."""
    lexicon = read_lexicon(spark, data_dir)
    preprocessed = text.prepare_text(
        _read_documents(spark, data_dir), PAPER_KEY, lexicon
    )
    bigram_stats = features.array_statistics(preprocessed, bigrams("terms"))
    return features.fit_vocabulary(bigram_stats).withColumnRenamed("term", "bigram")


def stem_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vocabulary term to the most frequent term with its stem, for merging counts."""
    return term_reports.stem_groups(fit_vocabulary(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each paper to a sparse vector of term counts over the vocabulary."""
    bags = materialize_paper_bags(spark, data_dir)
    vocabulary = features.Vocabulary.fit(bags)
    vector_size = F.lit(vocabulary.size).alias("vector_size")
    return vocabulary.vectors(bags, PAPER_KEY).select(
        *PAPER_KEY, vector_size, "indices", "counts"
    )


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and inverse document frequency of each vocabulary term."""
    term_stats = features.row_statistics(read_paper_terms(spark, data_dir), PAPER_KEY)
    idf_weights = features.with_idf(
        features.fit_vocabulary(term_stats), _read_documents(spark, data_dir)
    )
    return idf_weights.select("term", "df", "idf")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each paper's vocabulary terms."""
    bags = materialize_paper_bags(spark, data_dir)
    return features.Vocabulary.fit(bags).weights(bags, PAPER_KEY)


def paper_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's top 10 keywords by TF-IDF."""
    return term_reports.keywords(tfidf(spark, data_dir), PAPER_KEY)


def word_cloud_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's 100 most frequent terms and their relative frequencies."""
    return term_reports.word_cloud(_count_terms_by_year(spark, data_dir), "year")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved topic model's vocabulary coverage per year, to decide when to refit."""
    model_vocabulary = read_table(spark, data_dir, "topic_model")
    return term_reports.vocabulary_coverage(
        _count_terms_by_year(spark, data_dir), model_vocabulary, "year"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for at least 0.1% of all occurrences, with estimated counts."""
    lexicon = read_lexicon(spark, data_dir)
    return sketches.frequent_terms(
        text.term_occurrences(_read_documents(spark, data_dir), lexicon)
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct term counts, to choose the vocabulary size limit."""
    lexicon = read_lexicon(spark, data_dir)
    occurrences = text.term_occurrences(
        _read_dated_documents(spark, data_dir), lexicon, by=["year"]
    )
    return sketches.vocabulary_growth(occurrences, "year")


def approx_paper_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paper length percentiles per year, to detect failed text extraction."""
    documents = repartition_if_small(_read_dated_documents(spark, data_dir))
    n_tokens = F.size(tokenize("text"))
    length_quantiles = sketches.quantiles(
        documents, "year", n_tokens.cast("bigint"), (1, 50, 90, 99)
    )
    return length_quantiles.withColumnsRenamed({"n": "n_papers", "value": "n_tokens"})
