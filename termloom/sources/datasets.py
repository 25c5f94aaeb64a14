"""Loaders that prepare the input tables for the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.cleaning import papers_with_body
from termloom.operators.features import term_bags
from termloom.operators.hmm.model import HiddenMarkovModel
from termloom.operators.text import (
    Lexicon,
    assemble_documents,
    english_stop_words,
    term_rows,
)
from termloom.operators.topics.inference import SavedTopics
from termloom.runtime import files
from termloom.runtime.partitioning import single_row_df
from termloom.runtime.workspace import materialize_clustered
from termloom.sources.tables import read_table, table_path

PAPER_KEY = ("paper_no",)
REVIEW_KEY = ("review_id",)


def read_lexicon(
    spark: SparkSession, data_dir: str, extra_stop_words: Sequence[str] = ()
) -> Lexicon:
    """Read `lemmas` and `stop_words`, defaulting to no lemmas and Spark's English stop words."""

    def read_if_exists(name: str) -> DataFrame | None:
        table_exists = files.exists(spark, table_path(data_dir, name))
        return read_table(spark, data_dir, name) if table_exists else None

    stop_words = read_if_exists("stop_words")
    if stop_words is None:
        stop_words = english_stop_words(spark)
    if extra_stop_words:
        extra_words_df = single_row_df(spark).select(
            F.explode(F.lit(list(extra_stop_words)))
        )
        stop_words = stop_words.select("word").union(extra_words_df)
    return Lexicon.of(read_if_exists("lemmas"), stop_words)


def select_paper_documents(
    papers: DataFrame, keys: Sequence[str] = PAPER_KEY
) -> DataFrame:
    """Return `(keys, text)` for the papers that have a body."""
    return assemble_documents(papers_with_body(papers), keys, "full_text")


def read_paper_terms(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PAPER_KEY
) -> DataFrame:
    """Return `(keys, pos, term)` for the papers that have a body."""
    documents = select_paper_documents(read_table(spark, data_dir, "papers"), keys)
    return term_rows(documents, keys, read_lexicon(spark, data_dir))


def materialize_paper_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `(paper_no, bag)`, materialized because term weighting takes multiple passes."""
    return materialize_clustered(
        term_bags(read_paper_terms(spark, data_dir), PAPER_KEY)
    )


def read_saved_topics(spark: SparkSession, data_dir: str) -> SavedTopics:
    """Read the exported `topic_model` table, along with `topic_prior` if it exists."""
    path = table_path(data_dir, "topic_prior")
    prior = None
    if files.exists(spark, path):
        (prior,) = spark.read.schema("prior array<double>").parquet(path).first()
    return SavedTopics.of(read_table(spark, data_dir, "topic_model"), prior)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return one row per review.

    Duplicates are exact copies; including `label` in the key enables predicate pushdown on it.
    """
    return reviews.dropDuplicates([*REVIEW_KEY, "label"])


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_reviews(read_table(spark, data_dir, "reviews"))


def read_tagger_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the HMM tagger's state, transition and emission tables."""
    names = ("hmm_states", "hmm_transitions", "hmm_emissions")
    return [read_table(spark, data_dir, name) for name in names]


def read_tagger(spark: SparkSession, data_dir: str) -> HiddenMarkovModel:
    return HiddenMarkovModel.of(*read_tagger_tables(spark, data_dir))
