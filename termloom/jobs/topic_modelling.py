"""Fit a topic model on delivered CSV files of papers.

The output directory contains `rejected` (malformed files) and four CSV directories: `assignments`
(year, title and topic, without a header), `topic_table`, `top_words` and `fit_history`, which shows
whether the fit converged. `topic_model.parquet` and `topic_prior.parquet` hold the full model,
ready for inference on other papers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.features import term_bags
from termloom.operators.text import Lexicon, term_rows
from termloom.operators.topics.lda import TopicFeatures, TopicModel, TopicSettings
from termloom.operators.topics.passes import history_table
from termloom.operators.topics.reports import top_words, topic_terms
from termloom.runtime import files
from termloom.runtime.concurrency import run_concurrently
from termloom.runtime.partitioning import single_row_df
from termloom.runtime.workspace import materialize, stage_as_parquet, write_and_read
from termloom.sources import csv, deliveries
from termloom.sources.datasets import select_paper_documents, read_lexicon
from termloom.sources.tables import table_path


@dataclass(frozen=True)
class TopicRun:
    """The fitted model with its vocabulary, and the results as they were written."""

    model: TopicModel
    assignments: DataFrame
    top_words: DataFrame


def export_model(model: TopicModel, output_dir: str) -> DataFrame:
    """Write the tables that `read_saved_topics` needs, and return the model's term rows."""
    terms = model.to_table()
    prior = single_row_df(terms.sparkSession).select(F.lit(model.prior).alias("prior"))
    prior.write.parquet(table_path(output_dir, "topic_prior"))
    return write_and_read(terms, table_path(output_dir, "topic_model"))


def _write_model(model: TopicModel, output_dir: str) -> DataFrame:
    """Export the model, then write and return each topic's top words."""
    words = top_words(topic_terms(export_model(model, output_dir)))
    csv.write_report(words, f"{output_dir}/top_words", order=["topic", "rank"])
    return words


def write_topics(model: TopicModel, papers: DataFrame, output_dir: str) -> TopicRun:
    """Write the model, topic descriptions, fit history and the papers' `(year, title, topic)`."""
    spark = papers.sparkSession
    paper_topics = papers.select("year", "title", "topic")
    history = history_table(spark, model.history)
    words, *_ = run_concurrently(
        spark,
        lambda: _write_model(model, output_dir),
        lambda: csv.write_topic_table(model.describe(), f"{output_dir}/topic_table"),
        lambda: csv.write_report(
            history, f"{output_dir}/fit_history", ["pass_no", "topic"]
        ),
        lambda: csv.write_csv(paper_topics, f"{output_dir}/assignments"),
    )
    assignments = csv.read_csv(
        spark, f"{output_dir}/assignments", paper_topics.schema.toDDL()
    )
    return TopicRun(model, assignments, words)


def _fit_and_write_topics(
    records: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    lexicon: Lexicon,
    settings: TopicSettings,
) -> TopicRun:
    keys = [*keys, "year", "title"]
    bags = materialize(
        term_bags(term_rows(select_paper_documents(records, keys), keys, lexicon), keys)
    )
    features = TopicFeatures.fit(bags, keys, settings)
    model = TopicModel.fit(features, settings)
    return write_topics(model, model.assign(features), output_dir)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    lexicon: Lexicon | None = None,
    settings: TopicSettings = TopicSettings(),
    rejected_dir: str | None = None,
) -> TopicRun:
    """Fit topics and write them to a new directory. The lexicon defaults to that in `input_dir`."""
    files.require_path_absent(spark, output_dir)
    paper_files = deliveries.filter_by_kind(
        deliveries.read_deliveries(spark, input_dir), "papers"
    )
    valid_files = deliveries.screen(
        paper_files, rejected_dir or f"{output_dir}/rejected"
    )
    records = deliveries.scan_typed(valid_files, screened=True)
    lexicon = lexicon or read_lexicon(spark, input_dir)
    return _fit_and_write_topics(
        records, ["file_id", "record_no"], output_dir, lexicon, settings
    )


def run_strict(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    lexicon: Lexicon | None = None,
    settings: TopicSettings = TopicSettings(),
) -> TopicRun:
    """Like `run`, but stream files too large to validate up front, and fail on a stray quote.

    The lexicon defaults to the one in the parent directory of `csv_path`.
    """
    files.require_path_absent(spark, output_dir)
    records = csv.scan_csv(spark, csv_path, deliveries.PAPER_SCHEMA)
    # Persist the generated IDs before using them, so a retried task cannot change them.
    records_with_ids = stage_as_parquet(
        records.withColumn("record_no", F.monotonically_increasing_id())
    )
    lexicon = lexicon or read_lexicon(spark, files.parent(csv_path))
    return _fit_and_write_topics(
        records_with_ids, ["record_no"], output_dir, lexicon, settings
    )
