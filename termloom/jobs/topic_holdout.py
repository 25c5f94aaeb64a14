"""Fit and export a topic model, then validate the export on held-out papers.

The output directory contains the export (`topic_model.parquet` and `topic_prior.parquet`), the
held-out papers' topics (`unseen`) and the CSV report `agreement`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs.topic_modelling import export_model
from termloom.operators.features import term_bags
from termloom.operators.text import Lexicon, term_rows
from termloom.operators.topics.inference import SavedTopics
from termloom.operators.topics.lda import TopicFeatures, TopicModel, TopicSettings
from termloom.runtime import files
from termloom.runtime.concurrency import run_concurrently
from termloom.runtime.workspace import (
    materialize,
    materialize_clustered,
    write_and_read,
)
from termloom.sources.csv import write_report
from termloom.sources.datasets import (
    PAPER_KEY,
    select_paper_documents,
    read_lexicon,
    read_saved_topics,
)
from termloom.sources.tables import read_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HoldoutRun:
    """The reloaded export and its `(paper_no, mixture, topic)` rows for the held-out papers.

    `n_different` counts the papers for which the fitted model assigns a different topic.
    """

    export: SavedTopics
    unseen: DataFrame
    n_different: int


def _report_agreement(exported: DataFrame, fitted: DataFrame, path: str) -> int:
    joined = exported.join(
        fitted.select(*PAPER_KEY, F.col("topic").alias("fitted")), list(PAPER_KEY)
    )
    mismatch_count = F.count_if(~F.col("topic").eqNullSafe(F.col("fitted")))
    report = materialize(
        joined.agg(F.count("*").alias("n_unseen"), mismatch_count.alias("n_different"))
    )
    write_report(report, path, order=["n_unseen"])
    n_unseen, n_different = report.first()
    logger.info(
        "Export and fit differ on %d of %d unseen papers", n_different, n_unseen
    )
    return n_different


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    lexicon: Lexicon | None = None,
    settings: TopicSettings = TopicSettings(),
    hold_out_every: int = 5,
) -> HoldoutRun:
    """Write results to a new directory, holding out papers numbered a multiple of `hold_out_every`.

    Held-out papers do not affect the vocabulary, IDF weights, topics or priors.
    """
    files.require_path_absent(spark, output_dir)
    documents = select_paper_documents(read_table(spark, input_dir, "papers"))
    terms = term_rows(documents, PAPER_KEY, lexicon or read_lexicon(spark, input_dir))
    bags = materialize_clustered(term_bags(terms, PAPER_KEY))
    is_holdout = F.col("paper_no") % hold_out_every == 0
    features = TopicFeatures.fit(bags.filter(~is_holdout), PAPER_KEY, settings)
    model = TopicModel.fit(features, settings, learn_prior=True)
    export_model(model, output_dir)

    saved_model = read_saved_topics(spark, output_dir)
    holdout = bags.filter(is_holdout)
    term_counts = holdout.select(*PAPER_KEY, F.inline_outer("bag"))
    exported_assignments, fitted_assignments = run_concurrently(
        spark,
        lambda: write_and_read(
            saved_model.infer_counted(term_counts, PAPER_KEY), f"{output_dir}/unseen"
        ),
        lambda: model.assign(TopicFeatures.build(holdout, PAPER_KEY, model.vocabulary)),
    )
    n_different = _report_agreement(
        exported_assignments, fitted_assignments, f"{output_dir}/agreement"
    )
    return HoldoutRun(saved_model, exported_assignments, n_different)
