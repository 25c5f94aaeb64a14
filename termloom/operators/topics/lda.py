"""Fit LDA topic models on TF-IDF weights rather than counts.

A model depends only on the corpus and the settings. Partitioning, core count and row order affect
only the floating-point summation order, and therefore at most the last digits of the result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDAModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import dominant_topic
from termloom.operators.features import VOCABULARY_SIZE, Vocabulary
from termloom.operators.topics.expectation import (
    SettledDocuments,
    compute_term_weights,
    estimate_working_cells,
)
from termloom.operators.topics.optimizer import (
    BatchOptimizer,
    to_mllib_model,
    get_model_masses,
)
from termloom.operators.topics.passes import CONVERGENCE_PASSES, FitState, TopicProgress
from termloom.operators.topics.reports import resolve_terms
from termloom.runtime import arrow
from termloom.runtime.workspace import materialize

logger = logging.getLogger(__name__)

# Every pass broadcasts one weight per term and topic; this caps the broadcast at 256 MB.
MAX_MODEL_CELLS = 32_000_000

# Returns the state after a given pass, loaded from a checkpoint or computed by the callback.
PassCheckpointer = Callable[[int, Callable[[], FitState]], FitState]


@dataclass(frozen=True)
class TopicSettings:
    """LDA training settings. Each of the `iterations` is a full pass over the corpus.

    `partitions` is the number of tasks per pass. It affects performance but not the model, so by
    default it is derived from the corpus and cluster size.
    """

    n_topics: int = 10
    seed: int = 123
    vocabulary_size: int = VOCABULARY_SIZE
    iterations: int = 10
    partitions: int | None = None

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if field.name != "seed" and value is not None and value < 1:
                raise ValueError(f"{field.name} must be at least 1, not {value}")

    def random(self, pass_no: int) -> np.random.Generator:
        """Return an RNG seeded per pass, so a resumed fit need not replay earlier draws."""
        return np.random.default_rng([self.seed % 2**64, pass_no])


def _run_pass(optimizer: BatchOptimizer, state: FitState) -> FitState:
    return FitState(*optimizer.one_pass(state.masses, state.prior))


@dataclass(frozen=True)
class TopicFeatures:
    """A corpus ready for fitting: `(keys, n_terms, indices, tfidf)` rows and their vocabulary."""

    documents: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def build(
        cls,
        bags: DataFrame,
        keys: Sequence[str],
        vocabulary: Vocabulary,
        partitions: int | None = None,
    ) -> TopicFeatures:
        """Build TF-IDF vectors using an existing vocabulary, such as a fitted model's."""
        documents = vocabulary.training_vectors(bags, keys, partitions)
        # Documents of equal padded width are updated together, so fewer widths per batch is faster.
        return cls(
            materialize(documents.sortWithinPartitions(F.size("indices"))), vocabulary
        )

    @classmethod
    def fit(
        cls,
        bags: DataFrame,
        keys: Sequence[str],
        settings: TopicSettings,
        stop_words: Sequence[str] = (),
    ) -> TopicFeatures:
        """Fit a vocabulary and build features. Materialize `bags` first: it is read three times."""
        vocabulary = Vocabulary.fit(bags, settings.vocabulary_size, stop_words)
        return cls.build(bags, keys, vocabulary, settings.partitions)


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model, the vocabulary its term indices refer to, and its training history."""

    lda: LDAModel
    vocabulary: Vocabulary
    history: tuple[TopicProgress, ...] = ()

    @classmethod
    def fit(
        cls,
        features: TopicFeatures,
        settings: TopicSettings,
        learn_prior: bool = False,
        keep: PassCheckpointer = lambda pass_no, run_pass: run_pass(),
    ) -> TopicModel:
        """Fit the model. The document-topic prior is learned if `learn_prior`, else symmetric."""
        n_terms = max(features.vocabulary.size, 1)
        n_topics = settings.n_topics
        if n_terms * n_topics > MAX_MODEL_CELLS:
            raise ValueError(
                f"{n_terms:,} terms by {n_topics} topics is too large to broadcast"
            )
        state = FitState.start(n_terms, n_topics, settings.random(0))
        history = []
        optimizer = BatchOptimizer(features.documents, learn_prior)
        for pass_no in range(1, settings.iterations + 1):
            input_state, reseeded_topics = state, []
            if 1 < pass_no <= settings.iterations + 1 - CONVERGENCE_PASSES:
                input_state, reseeded_topics = state.revived(settings.random(pass_no))
            state = keep(pass_no, partial(_run_pass, optimizer, input_state))
            progress = state.progress(input_state, pass_no, reseeded_topics)
            max_change = max(topic.moved for topic in progress)
            logger.info(
                "Pass %d revived %s and moved topics by %.4f",
                pass_no,
                reseeded_topics,
                max_change,
            )
            history += progress
        model = to_mllib_model(
            features.documents.sparkSession, state.masses, state.prior
        )
        return cls(model, features.vocabulary, tuple(history))

    @property
    def prior(self) -> list[float]:
        """The document-topic Dirichlet prior, one concentration value per topic."""
        return self.lda.estimatedDocConcentration().toArray().tolist()

    def assign(self, features: TopicFeatures, keep_vectors: bool = False) -> DataFrame:
        """Return `(keys, n_terms, mixture, topic)` for each document.

        Documents with all-zero TF-IDF get an all-zero mixture and a null topic. With
        `keep_vectors`, the result also includes `indices` and `tfidf`.
        """
        drop_cols = () if keep_vectors else ("indices", "tfidf")
        topics = compute_term_weights(self._masses)
        prior = np.array(self.prior)
        inferred = arrow.map_rows(
            features.documents,
            features.documents.drop(*drop_cols).columns,
            "mixture array<double>",
            lambda batch: [
                arrow.matrix_to_list_array(
                    SettledDocuments(batch, topics, prior).mixtures()
                )
            ],
            cells=lambda batch: estimate_working_cells(batch, len(prior)),
        )
        return inferred.withColumn("topic", dominant_topic("mixture", tolerance=0.0))

    @cached_property
    def _masses(self) -> np.ndarray:
        return get_model_masses(self.vocabulary.table.sparkSession, self.lda)

    @property
    def probabilities(self) -> np.ndarray:
        """Each term's probability in each topic, one row per term index."""
        return self._masses / self._masses.sum(axis=0)

    def describe(self, n_terms: int = 50) -> DataFrame:
        """Return `(topic, term_indices, term_weights)`, with 0-based topics and descending weights.

        Weights are truncated to 12 decimals, and ties go to the lower term index. In MLlib, the
        order of such ties would depend on each run's rounding errors.
        """
        weights = np.floor(self.probabilities.T * 1e12) / 1e12
        top_indices = np.argsort(-weights, axis=1, kind="stable")[:, :n_terms]
        columns = {
            "topic": np.arange(len(weights), dtype=np.int32),
            "term_indices": arrow.matrix_to_list_array(top_indices.astype(np.int32)),
            "term_weights": arrow.matrix_to_list_array(
                np.take_along_axis(weights, top_indices, axis=1)
            ),
        }
        return self.vocabulary.table.sparkSession.createDataFrame(pa.table(columns))

    def top_terms(self, n_terms: int = 50) -> DataFrame:
        """Return `(topic, rank, term_index, term, weight)`; topics start at 0 and ranks at 1."""
        return resolve_terms(self.describe(n_terms), self.vocabulary.table)

    def to_table(self) -> DataFrame:
        """Export the full model as `(term_index, term, idf, weights)` rows for `SavedTopics`."""
        weights = arrow.matrix_to_list_array(self.probabilities)
        weights_table = pa.table(
            {"term_index": np.arange(len(weights)), "weights": weights}
        )
        vocabulary_df = self.vocabulary.table
        joined = vocabulary_df.sparkSession.createDataFrame(weights_table).join(
            vocabulary_df, "term_index"
        )
        return joined.select(
            F.col("term_index").cast("bigint"), "term", "idf", "weights"
        )
