"""Streaming Viterbi decoding of observed words."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from termloom.operators.hmm.decoding import best_paths
from termloom.operators.hmm.model import HiddenMarkovModel
from termloom.operators.hmm.sequences import Sequences
from termloom.runtime.workspace import materialize
from termloom.streaming.base import StreamJob, id_range_partition, read_matching_rows

_WORDS_SCHEMA = "seq_id bigint, t int, symbol string, arrived_at timestamp"
_PATHS_SCHEMA = "seq_id bigint, n_steps bigint, last_arrival timestamp, path array<bigint>, log_prob double"


def _get_latest_decodings(decodings: GroupedData) -> DataFrame:
    """Return each sequence's latest decoding. Sequences only grow, so it has the most steps."""
    decoding = F.struct("n_steps", "last_arrival", "path", "log_prob")
    return decodings.agg(F.max_by(decoding, "n_steps").alias("newest")).select(
        "seq_id", "newest.*"
    )


class ViterbiPathTracker(StreamJob):
    """Maintains each sequence's Viterbi path in `paths` and deduplicated observations in `words`.

    A late observation can change any earlier state, so each batch fully re-decodes the affected
    sequences and leaves the others unchanged.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, model: HiddenMarkovModel
    ) -> None:
        super().__init__(spark, output_dir)
        self.model = model
        self.words = self.table("words", _WORDS_SCHEMA, id_range_partition("seq_id"))
        self.paths = self.keyed_table(
            "paths", _PATHS_SCHEMA, ["seq_id"], _get_latest_decodings
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = read_matching_rows(self.words, batch_df, ["seq_id"])
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            batch_df.select(*existing_df.columns, F.lit(True).alias("is_new"))
        )
        deduplicated_df = materialize(
            combined_df.groupBy(existing_df.columns).agg(
                F.min("is_new").alias("is_new")
            )
        )
        last_arrivals = deduplicated_df.groupBy("seq_id").agg(
            F.max("arrived_at").alias("last_arrival")
        )
        decoded_paths = best_paths(
            self.model, Sequences.of(deduplicated_df, n_states=self.model.n_states)
        )
        self.paths.append(decoded_paths.join(last_arrivals, "seq_id"), batch_id)
        self.words.append(deduplicated_df.filter("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self.paths.read()
