"""Queries that preprocess raw text into terms, as individual stages or as a full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions import text as expressions
from termloom.jobs import prepared_corpus
from termloom.operators import term_reports, text
from termloom.runtime.partitioning import repartition_if_small
from termloom.runtime.workspace import scratch_path
from termloom.sources.datasets import (
    PAPER_KEY,
    REVIEW_KEY,
    select_paper_documents,
    read_lexicon,
    read_paper_terms,
    read_reviews,
)
from termloom.sources.tables import read_table


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document from each paper's body; a null body becomes an empty document."""
    return text.assemble_documents(
        read_table(spark, data_dir, "papers"), PAPER_KEY, "full_text"
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each paper's body into tokens of at least two characters."""
    documents = repartition_if_small(assemble_documents(spark, data_dir))
    return documents.select(*PAPER_KEY, expressions.tokenize("text").alias("tokens"))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each paper's tokens by dictionary lookup, preserving token order."""
    documents = assemble_documents(spark, data_dir)
    return text.lemmatize(documents, PAPER_KEY, read_lexicon(spark, data_dir))


def collect_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each paper's lemmas in order, stripping non-letters but keeping stop words."""
    tokens = text.token_rows(assemble_documents(spark, data_dir), PAPER_KEY)
    lemmas = read_lexicon(spark, data_dir).add_lemma(tokens)
    normalized = lemmas.withColumn("lemma", expressions.letters_only("lemma"))
    token_arrays = text.collect_tokens(normalized, PAPER_KEY, "lemma", "tokens")
    return token_arrays.withColumn("tokens", F.array_remove("tokens", ""))


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-letter characters from each review's tokens."""
    tokens = expressions.normalize_tokens("tokens")
    return read_reviews(spark, data_dir).select(*REVIEW_KEY, tokens.alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each review and count the removed tokens."""
    stop_list = text.StopList.of(read_table(spark, data_dir, "stop_words"))
    return text.remove_stop_words(read_reviews(spark, data_dir), REVIEW_KEY, stop_list)


def dedupe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each review's tokens, preserving first-occurrence order."""
    tokens = expressions.distinct_tokens("tokens")
    return read_reviews(spark, data_dir).select(*REVIEW_KEY, tokens.alias("tokens"))


def prepare_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each paper's body into ordered terms for the feature and topic queries."""
    documents = assemble_documents(spark, data_dir)
    return text.prepare_text(documents, PAPER_KEY, read_lexicon(spark, data_dir))


def materialize_prepared_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each paper's terms, then report corpus size per year from the stored data."""
    return prepared_corpus.run(spark, data_dir, scratch_path(spark, "corpus"))


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 words by document frequency, excluding existing stop words."""
    words = term_reports.stop_word_candidates(
        read_paper_terms(spark, data_dir), PAPER_KEY
    )
    n_papers = (
        select_paper_documents(read_table(spark, data_dir, "papers"))
        .agg(F.count("*"))
        .scalar()
    )
    candidates = words.withColumnRenamed("n_documents", "n_papers")
    return candidates.withColumn("paper_share", F.col("n_papers") / n_papers)


def lemma_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens whose lemma lookup fails only because of capitalization or ligatures."""
    lemmas = read_table(spark, data_dir, "lemmas")
    gaps = term_reports.find_missed_lemmas(assemble_documents(spark, data_dir), lemmas)
    return gaps.withColumnRenamed("df", "n_papers")
