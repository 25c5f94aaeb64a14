"""Decode sequences with an existing or newly trained tagger, and lattices with their own models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.hmm import training
from termloom.operators.hmm.decoding import best_paths, open_vocabulary_paths
from termloom.operators.hmm.lattices import decode_lattices, invalid_lattices
from termloom.operators.hmm.sequences import Sequences
from termloom.runtime import files
from termloom.runtime.concurrency import run_concurrently
from termloom.runtime.workspace import stage_as_parquet, write_and_read
from termloom.sources.datasets import read_tagger
from termloom.sources.tables import read_table


@dataclass(frozen=True)
class TaggerRun:
    """Estimates `(kind, state, outcome, n, prob)` and paths `(seq_id, n_unseen, path, log_prob)`."""

    estimates: DataFrame
    paths: DataFrame


def decode_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return `(seq_id, n_steps, path, log_prob)`. Fail fast on an out-of-range model probability."""
    model = read_tagger(spark, input_dir)
    observations = read_table(spark, input_dir, "observations")
    return best_paths(model, Sequences.of(observations, n_states=model.n_states))


def run_sequences(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write every sequence's best path to `paths` in a new output directory."""
    files.require_path_absent(spark, output_dir)
    return write_and_read(decode_observations(spark, input_dir), f"{output_dir}/paths")


def _get_unannotated_sequences(observations: DataFrame, states: DataFrame) -> Sequences:
    """Return the sequences with no annotated words, or no sequences if there is no training data."""
    annotated = training.annotated_sequences(observations, states)
    words = observations.select("seq_id", "t", "symbol").filter(
        F.lit(not annotated.table.isEmpty())
    )
    unannotated = stage_as_parquet(annotated.join(words, "left_anti"))
    return Sequences.of(unannotated, n_states=states.count())


def train_and_tag(spark: SparkSession, input_dir: str, output_dir: str) -> TaggerRun:
    """Train a tagger on the annotated words and tag every unannotated sequence.

    Writes `estimates` and `paths` to a new output directory. A null or out-of-vocabulary word
    keeps its time step and is tagged from context. Without annotations, nothing is tagged.
    """
    files.require_path_absent(spark, output_dir)
    observations, states = (
        read_table(spark, input_dir, name) for name in ("observations", "hmm_states")
    )

    def train() -> DataFrame:
        trained = training.train_supervised(observations, states)
        return write_and_read(trained, f"{output_dir}/estimates")

    estimates, sequences = run_concurrently(
        spark, train, lambda: _get_unannotated_sequences(observations, states)
    )
    paths = open_vocabulary_paths(
        training.model_from_estimates(estimates, states), sequences
    )
    return TaggerRun(estimates, write_and_read(paths, f"{output_dir}/paths"))


def run_lattices(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write `decoded` (including the matrices) and `quarantine` to a new output directory.

    Returns `(lattice_id, status, path, log_prob)` for every lattice.
    """
    files.require_path_absent(spark, output_dir)
    lattices = read_table(spark, input_dir, "lattices")
    invalid = write_and_read(invalid_lattices(lattices), f"{output_dir}/quarantine")
    decoded = write_and_read(decode_lattices(lattices), f"{output_dir}/decoded")
    return decoded.select("lattice_id", "status", "path", "log_prob").unionByName(
        invalid.select("lattice_id", F.lit("invalid").alias("status")),
        allowMissingColumns=True,
    )
