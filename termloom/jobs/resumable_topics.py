"""Checkpointed topic model training. An interrupted run loses only its current stage or pass.

The work directory contains `terms`, `vocabulary`, `idf`, `passes`, `model` and `assignments`. It
also records the input fingerprints and settings, and a run that does not match them is rejected.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import DataFrame, SparkSession

from termloom.operators import features
from termloom.operators.topics.lda import TopicFeatures, TopicModel, TopicSettings
from termloom.operators.topics.passes import FitState
from termloom.runtime import files
from termloom.runtime.restarts import (
    register_run_metadata,
    fingerprint_input,
    write_once,
)
from termloom.sources.datasets import PAPER_KEY, read_paper_terms
from termloom.sources.tables import table_path

logger = logging.getLogger(__name__)

_INPUTS = ("papers", "lemmas", "stop_words")


@dataclass
class ResumableTopics:
    """Topic pipeline that loads completed stages from `work_dir` and computes the rest.

    Once the terms are saved, `data_dir` is no longer needed and does not have to exist.
    """

    spark: SparkSession
    data_dir: str
    work_dir: str
    settings: TopicSettings = TopicSettings()

    def __post_init__(self) -> None:
        register_run_metadata(
            self.spark, self.work_dir, "settings", asdict(self.settings)
        )
        if files.exists(self.spark, self.data_dir):
            paths = {name: table_path(self.data_dir, name) for name in _INPUTS}
            inputs = {
                name: fingerprint_input(self.spark, path)
                for name, path in paths.items()
            }
            register_run_metadata(self.spark, self.work_dir, "inputs", inputs)
        else:
            logger.warning(
                "%s is gone; relying on the stages in %s", self.data_dir, self.work_dir
            )

    def _pass_stage(self, pass_no: int, run: Callable[[], FitState]) -> FitState:
        stage_dir = f"{self.work_dir}/passes/{pass_no}"
        path = write_once(
            self.spark,
            stage_dir,
            lambda attempt_dir: run().save(self.spark, attempt_dir),
        )
        return FitState.load(self.spark, path)

    def _table_stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        stage_dir = f"{self.work_dir}/{name}"
        path = write_once(
            self.spark,
            stage_dir,
            lambda attempt_dir: compute().write.parquet(attempt_dir),
        )
        return self.spark.read.parquet(path)

    @cached_property
    def _bags(self) -> DataFrame:
        def build_term_bags() -> DataFrame:
            return features.term_bags(
                read_paper_terms(self.spark, self.data_dir), PAPER_KEY
            )

        return self._table_stage("terms", build_term_bags)

    @cached_property
    def _vocabulary(self) -> features.Vocabulary:
        def build_vocabulary() -> DataFrame:
            statistics = features.bag_statistics(self._bags)
            return features.fit_vocabulary(statistics, self.settings.vocabulary_size)

        def compute_idf() -> DataFrame:
            return features.with_idf(
                self._table_stage("vocabulary", build_vocabulary), self._bags
            )

        return features.Vocabulary.of(self._table_stage("idf", compute_idf))

    @cached_property
    def _features(self) -> TopicFeatures:
        partitions = self.settings.partitions
        return TopicFeatures.build(self._bags, PAPER_KEY, self._vocabulary, partitions)

    def fit(self) -> TopicModel:
        """Run the stages through training and return the model loaded from its checkpoint."""

        def fit_and_save(attempt_dir: str) -> None:
            TopicModel.fit(
                self._features, self.settings, keep=self._pass_stage
            ).lda.save(attempt_dir)

        path = write_once(self.spark, f"{self.work_dir}/model", fit_and_save)
        return TopicModel(LocalLDAModel.load(path), self._vocabulary)

    def assign(self) -> DataFrame:
        """Run all stages and return `(paper_no, n_terms, topic)`."""
        return self._table_stage(
            "assignments", lambda: self.fit().assign(self._features).drop("mixture")
        )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Start or resume training in `output_dir` and return the topic assignments."""
    return ResumableTopics(spark, input_dir, output_dir, settings).assign()
