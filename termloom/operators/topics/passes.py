"""LDA training state between passes, and reinitialization of collapsing topics.

The term prior flattens a low-weight topic, so it is assigned fewer documents and keeps shrinking
until it is empty. Such a topic is merged into the largest one, which most likely mixes several
subjects, and the result is split in two (split-and-merge, after Ueda et al., 2000).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from termloom.operators.topics.inference import TOPIC_PRIOR
from termloom.operators.topics.optimizer import TERM_PRIOR
from termloom.runtime import arrow

# A topic is reinitialized when its weight falls below this fraction of the mean topic weight.
STARVING_SHARE = 1 / 3
# Topics are only reinitialized if this many passes remain for the split topics to diverge.
CONVERGENCE_PASSES = 3

_START_SHAPE, _HALVING_SHAPE = 10.0, 20.0
_HISTORY_SCHEMA = (
    "pass_no int, topic int, weight double, share double, moved double, revived boolean"
)


class TopicProgress(NamedTuple):
    """Training metrics for one topic after one pass."""

    pass_no: int  # 1-based
    topic: int  # 0-based
    weight: float  # TF-IDF weight assigned to the topic in this pass
    share: float  # weight as a fraction of the corpus total
    moved: float  # total variation distance from the term distribution before the pass
    revived: (
        bool  # whether the topic was reinitialized by split-and-merge before the pass
    )


@dataclass(frozen=True)
class FitState:
    """The unnormalized term-topic matrix (one row per term) and the prior over topics."""

    masses: np.ndarray
    prior: np.ndarray

    @classmethod
    def start(cls, n_terms: int, n_topics: int, rng: np.random.Generator) -> FitState:
        """Initialize near-uniform topics with just enough noise to break symmetry."""
        masses = rng.gamma(_START_SHAPE, 1 / _START_SHAPE, (n_terms, n_topics))
        return cls(masses, np.full(n_topics, TOPIC_PRIOR))

    @property
    def probabilities(self) -> np.ndarray:
        return self.masses / self.masses.sum(axis=0)

    @property
    def learned(self) -> np.ndarray:
        """The expected term counts from the documents, excluding the term prior."""
        return np.maximum(self.masses - TERM_PRIOR, 0.0)

    def revived(self, rng: np.random.Generator) -> tuple[FitState, list[int]]:
        """Reinitialize low-weight topics by split-and-merge, preserving the total weight.

        Return the resulting state and the indices of the reinitialized topics.
        """
        counts, revived_topics = self.learned, []
        for topic in np.argsort(counts.sum(axis=0), kind="stable").tolist():
            weights = counts.sum(axis=0)
            if weights[topic] < STARVING_SHARE * weights.mean():
                largest_topic = weights.argmax()
                merged = counts[:, topic] + counts[:, largest_topic]
                split = merged * rng.beta(_HALVING_SHAPE, _HALVING_SHAPE, len(merged))
                counts[:, topic], counts[:, largest_topic] = split, merged - split
                revived_topics.append(topic)
        return (
            FitState(counts + TERM_PRIOR, self.prior) if revived_topics else self
        ), revived_topics

    def progress(
        self, previous: FitState, number: int, revived_topics: list[int]
    ) -> list[TopicProgress]:
        """Return per-topic metrics for pass `number`, comparing this state with `previous`."""
        weights = self.learned.sum(axis=0)
        tv_distances = (
            np.abs(self.probabilities - previous.probabilities).sum(axis=0) / 2
        )
        rows = np.column_stack(
            [weights, weights / (weights.sum() or 1.0), tv_distances]
        ).tolist()
        return [
            TopicProgress(number, k, *row, k in revived_topics)
            for k, row in enumerate(rows)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state to Parquet with one row per topic."""
        columns = {
            "prior": self.prior,
            "masses": arrow.matrix_to_list_array(self.masses.T),
        }
        table = pa.table({"topic": np.arange(len(self.prior)), **columns})
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FitState:
        reader = spark.read.schema("topic bigint, prior double, masses array<double>")
        table = reader.parquet(path).toArrow().sort_by("topic")
        masses = arrow.values(table["masses"]).reshape(len(table), -1).T
        return cls(masses, arrow.values(table["prior"]))


def history_table(spark: SparkSession, history: Sequence[TopicProgress]) -> DataFrame:
    """Convert the training history to a DataFrame with one column per `TopicProgress` field."""
    columns = {
        name: [getattr(row, name) for row in history] for name in TopicProgress._fields
    }
    return spark.createDataFrame(pa.table(columns), _HISTORY_SCHEMA)
