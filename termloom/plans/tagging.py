"""Queries that train hidden Markov models (HMMs) and use them to decode sequences."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import extract_lowercase_words
from termloom.jobs import tagging
from termloom.operators.hmm import decoding, training, windows
from termloom.operators.hmm.lattices import decode_lattices
from termloom.operators.hmm.model import HiddenMarkovModel
from termloom.operators.hmm.sequences import Sequences
from termloom.runtime.partitioning import repartition_if_small
from termloom.runtime.workspace import scratch_path
from termloom.sources.datasets import PAPER_KEY, read_tagger, read_tagger_tables
from termloom.sources.tables import read_table

# Probability floor for unseen words and transitions when tagging raw text.
UNSEEN_PROBABILITY = 1e-8


def _load_tagger_and_sequences(
    spark: SparkSession, data_dir: str
) -> tuple[HiddenMarkovModel, Sequences]:
    model = read_tagger(spark, data_dir)
    return model, Sequences.of(
        read_table(spark, data_dir, "observations"), n_states=model.n_states
    )


def viterbi_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the most likely states for each observation sequence using the shared tagger."""
    return tagging.decode_observations(spark, data_dir)


def viterbi_lattice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the best path for each stored lattice, quarantining malformed lattices."""
    return tagging.run_lattices(spark, data_dir, scratch_path(spark, "lattices"))


def viterbi_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best path, score, score matrix and backpointer matrix for each valid lattice."""
    return decode_lattices(read_table(spark, data_dir, "lattices"))


def hmm_emission_lattice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sequence's matrix of emission probabilities, one value per step and state."""
    states, emissions = (
        read_table(spark, data_dir, n) for n in ("hmm_states", "hmm_emissions")
    )
    sequences = Sequences.of(read_table(spark, data_dir, "observations"))
    return decoding.emission_lattice(states, emissions, sequences)


def viterbi_trellis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Viterbi score and backpointer for each sequence, step and state."""
    return decoding.trellis_cells(*_load_tagger_and_sequences(spark, data_dir))


def viterbi_backpointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backpointer for each reachable trellis cell (0 at the first step)."""
    cells = viterbi_trellis(spark, data_dir)
    return cells.filter(F.col("log_score") > float("-inf")).drop("log_score")


def viterbi_best_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log probability and final state of each sequence's best path."""
    return decoding.best_scores(*_load_tagger_and_sequences(spark, data_dir))


def viterbi_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best path for each decodable sequence, with one row per step."""
    steps = decoding.step_states(*_load_tagger_and_sequences(spark, data_dir), ["t"])
    return steps.filter(F.col("state").isNotNull())


def viterbi_word_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded state and its tag for each observed word."""
    model, sequences = _load_tagger_and_sequences(spark, data_dir)
    steps = decoding.step_states(model, sequences)
    return steps.withColumn("tag", model.tag_of(F.col("state")))


def viterbi_windowed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each word using a context window of up to 256 steps on either side."""
    return windows.windowed_states(*_load_tagger_and_sequences(spark, data_dir))


def viterbi_least_likely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 decodable sequences with the lowest log probability per word."""
    return decoding.least_likely(*_load_tagger_and_sequences(spark, data_dir))


def viterbi_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first step with no reachable state, and why, for each undecodable sequence."""
    return decoding.find_dead_ends(*_load_tagger_and_sequences(spark, data_dir))


def hmm_sequence_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sequence's total likelihood and the posterior probability of its best path."""
    return decoding.likelihoods(*_load_tagger_and_sequences(spark, data_dir))


def tagger_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of decoded states against annotated states."""
    observations = read_table(spark, data_dir, "observations")
    return decoding.confusion_matrix(read_tagger(spark, data_dir), observations)


def tag_paper_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag raw abstracts, applying a probability floor to unseen words and transitions."""
    model = read_tagger(spark, data_dir).with_floor(math.log(UNSEEN_PROBABILITY))
    abstracts = read_table(spark, data_dir, "papers").select(*PAPER_KEY, "abstract")
    abstracts_with_words = repartition_if_small(
        abstracts.filter(F.col("abstract").rlike(r"\p{L}"))
    )
    tokenized = abstracts_with_words.withColumn(
        "symbol", extract_lowercase_words("abstract")
    )
    return decoding.decode_rows(model, tokenized, PAPER_KEY).select(
        *PAPER_KEY,
        F.col("symbol").alias("words"),
        F.transform("path", model.tag_of).alias("tags"),
        "log_prob",
    )


def hmm_train_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tagger's probabilities from the hand-annotated words."""
    observations = read_table(spark, data_dir, "observations")
    return training.train_supervised(
        observations, read_table(spark, data_dir, "hmm_states")
    )


def tagger_train_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on the annotated words and tag all other sequences, including unseen words."""
    return tagging.train_and_tag(spark, data_dir, scratch_path(spark, "tagger")).paths


def hmm_viterbi_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adapt the tagger to the unannotated text with three iterations of Viterbi training."""
    observations = read_table(spark, data_dir, "observations")
    return training.viterbi_training(observations, *read_tagger_tables(spark, data_dir))
