"""Profile and fit topics on an exported corpus: one paper file and one author file of any size.

The output directory contains the outputs of the profile and topic jobs, plus `papers`: every paper
record with its terms and assigned topic.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs.corpus_profile import write_profile
from termloom.jobs.topic_modelling import write_topics
from termloom.operators.features import term_bags
from termloom.operators.text import Lexicon, assemble_documents, prepare_text
from termloom.operators.topics.lda import TopicFeatures, TopicModel, TopicSettings
from termloom.runtime import files
from termloom.runtime.concurrency import run_concurrently
from termloom.runtime.partitioning import repartition_if_small
from termloom.runtime.workspace import materialize, stage_as_parquet, write_and_read
from termloom.sources.datasets import read_lexicon
from termloom.sources.deliveries import AUTHOR_SCHEMA, PAPER_SCHEMA
from termloom.sources.large_csv import MalformedQuotingError, LargeCsv

logger = logging.getLogger(__name__)

_KEY = ["record_no"]


def _read_authors(spark: SparkSession, path: str) -> DataFrame:
    try:
        return LargeCsv.read(spark, path).inferred(fractions=False)
    except MalformedQuotingError as error:
        logger.error("The author file is rejected, so no author is profiled: %s", error)
        return spark.createDataFrame([], AUTHOR_SCHEMA)


def _run_topic_modelling(
    records: DataFrame, output_dir: str, lexicon: Lexicon, settings: TopicSettings
) -> DataFrame:
    passthrough_cols = [*_KEY, "source_id", "year", "title", "has_body"]
    flagged = records.withColumn("has_body", F.isnotnull("full_text"))
    documents = assemble_documents(flagged, passthrough_cols, "full_text")
    prepared = stage_as_parquet(prepare_text(documents, passthrough_cols, lexicon))
    bags = term_bags(
        repartition_if_small(prepared.filter("has_body")), _KEY, F.col("terms")
    )
    features = TopicFeatures.fit(materialize(bags), _KEY, settings)
    model = TopicModel.fit(features, settings)

    topics = model.assign(features).select(*_KEY, "topic")
    papers = write_and_read(prepared.join(topics, _KEY, "left"), f"{output_dir}/papers")
    write_topics(model, papers.filter("has_body"), output_dir)
    return papers.drop("has_body")


def run(
    spark: SparkSession,
    paper_file: str,
    author_file: str,
    output_dir: str,
    lexicon: Lexicon,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Write to a new directory and return `(record_no, source_id, year, title, terms, topic)`.

    Records are numbered from 1 in file order. Those without a body have no terms and are excluded
    from training, and those without a weighted term have no topic. Malformed quoting in the paper
    file fails the job before anything is written. A malformed author file is logged and treated
    as empty.
    """
    files.require_path_absent(spark, output_dir)
    papers = LargeCsv.read(spark, paper_file)

    def scan(kind: str) -> DataFrame:
        if kind == "papers":
            return papers.inferred(fractions=False)
        return _read_authors(spark, author_file)

    papers_with_topics, _ = run_concurrently(
        spark,
        lambda: _run_topic_modelling(
            papers.typed(PAPER_SCHEMA), output_dir, lexicon, settings
        ),
        lambda: write_profile(spark, scan, output_dir),
    )
    return papers_with_topics


def run_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    lexicon: Lexicon | None = None,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Call `run` on `papers.csv` and `authors.csv` in `input_dir`, defaulting to its lexicon."""
    paths = f"{input_dir}/papers.csv", f"{input_dir}/authors.csv"
    return run(
        spark, *paths, output_dir, lexicon or read_lexicon(spark, input_dir), settings
    )
