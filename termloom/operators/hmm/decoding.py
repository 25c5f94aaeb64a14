"""Viterbi decoding over a table of sequences, and reports derived from the results.

All states are evaluated at every step. Ties are broken by the lowest final state, then the lowest
predecessor at each step. A sequence whose paths all have probability 0 gets a null path and a
score of -Infinity.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.operators.hmm import trellis
from termloom.operators.hmm.model import (
    HiddenMarkovModel,
    Parameters,
    emitters_by_symbol,
    read_states,
    state_array,
)
from termloom.operators.hmm.sequences import BLOCK_KEYS, Sequences
from termloom.operators.hmm.stitching import with_boundaries
from termloom.operators.lookup import Lookup
from termloom.operators.ranking import rounded_sort_key, top_rows
from termloom.runtime import arrow

PATH_SCHEMA = "path array<bigint>, log_prob double"


def _get_initial_scores(
    model: Parameters, batch: pa.RecordBatch, column: str = "entry"
) -> np.ndarray:
    """Return each run's initial scores from `column`, defaulting to the log start probabilities."""
    initial_scores = np.tile(model.start, (len(batch), 1))
    if column in batch.column_names:
        has_scores = arrow.values(batch[column].is_valid())
        initial_scores[has_scores] = arrow.values(batch[column]).reshape(
            -1, len(model.start)
        )
    return initial_scores


def _get_boundary_states(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Return each run's boundary state index from `column`, or -1 if it is unconstrained."""
    if column not in batch.column_names:
        return np.full(len(batch), -1)
    return arrow.values(batch[column].fill_null(-1))


def run_paths(model: Parameters, batch: pa.RecordBatch) -> list[pa.Array | np.ndarray]:
    """Return each run's best path and final score as the `PATH_SCHEMA` columns."""
    lengths = arrow.lengths(batch["symbol"])
    initial_scores = _get_initial_scores(model, batch)
    first_states = _get_boundary_states(batch, "first")
    last_states = _get_boundary_states(batch, "last")
    # Rebase stitched blocks to a score of 0 so tie-breaking keeps its precision late in a sequence.
    stitched = np.flatnonzero(first_states >= 0)
    score_offsets = np.zeros(len(batch))
    score_offsets[stitched] = initial_scores[stitched, first_states[stitched]]
    initial_scores[stitched] = trellis.log(
        np.eye(len(model.states))[first_states[stitched]]
    )
    scores = trellis.forward(
        initial_scores, model.transitions, model.emissions(batch), lengths
    )
    final_scores = scores[trellis.last_rows(lengths)]
    last_states = np.where(
        last_states >= 0, last_states, trellis.first_argmax(final_scores)
    )
    log_prob = score_offsets + final_scores[np.arange(len(batch)), last_states]
    path = trellis.backtrace(scores, model.transitions, lengths, last_states)
    return [
        arrow.to_list_array(model.states[path], lengths, np.isinf(log_prob)),
        log_prob,
    ]


def _decode_runs_with_unseen_counts(
    model: Parameters, batch: pa.RecordBatch
) -> list[pa.Array | np.ndarray]:
    starts = trellis.first_rows(arrow.lengths(batch["symbol"]))
    return [
        *run_paths(model, batch),
        np.add.reduceat(model.unseen(batch), starts, dtype=np.int64),
    ]


def _scores(
    model: Parameters, batch: pa.RecordBatch, emissions: np.ndarray
) -> np.ndarray:
    lengths = arrow.lengths(batch["symbol"])
    return trellis.forward(
        _get_initial_scores(model, batch), model.transitions, emissions, lengths
    )


def _compute_run_trellis(model: Parameters, batch: pa.RecordBatch) -> list[pa.Array]:
    lengths = arrow.lengths(batch["symbol"])
    scores = _scores(model, batch, model.emissions(batch))
    pointers = trellis.backpointers(scores, model.transitions, lengths)
    continuation_starts = trellis.first_rows(lengths)[
        arrow.values(batch["entry_from"].is_valid())
    ]
    pointers[continuation_starts] = arrow.values(batch["entry_from"]).reshape(
        -1, len(model.states)
    )
    predecessors = np.where(
        (pointers >= 0) & np.isfinite(scores), model.states[pointers], 0
    )
    return [
        arrow.to_list_array(matrix.ravel(), lengths * matrix.shape[1])
        for matrix in (scores, predecessors)
    ]


def _compute_run_likelihoods(
    model: Parameters, batch: pa.RecordBatch
) -> list[np.ndarray]:
    lengths = arrow.lengths(batch["symbol"])
    emissions = model.emissions(batch)
    initial_scores = _get_initial_scores(model, batch, "entry_total")
    ends = trellis.last_rows(lengths)
    totals = trellis.forward(
        initial_scores, model.transitions, emissions, lengths, trellis.log_sum
    )
    return [
        trellis.log_sum(totals[ends].T),
        _scores(model, batch, emissions)[ends].max(axis=1),
    ]


def _find_run_dead_ends(model: Parameters, batch: pa.RecordBatch) -> list[np.ndarray]:
    lengths = arrow.lengths(batch["symbol"])
    emissions = model.emissions(batch)
    starts = trellis.first_rows(lengths)
    n_reachable_steps = np.add.reduceat(
        np.isfinite(_scores(model, batch, emissions)).any(axis=1), starts
    )
    has_emitter = np.isfinite(
        emissions[starts + np.minimum(n_reachable_steps, lengths - 1)]
    ).any(axis=1)
    return [n_reachable_steps.astype(np.int32), has_emitter]


def _build_constrained_runs(
    model: HiddenMarkovModel, sequences: Sequences, keep: Sequence[str]
) -> DataFrame:
    """Build one run per block, constrained to the best path's entry and exit states."""
    blocks = with_boundaries(model, sequences)
    # If stitching found no path, the sequence's earlier blocks must not report one either.
    unreachable_scores = F.array_repeat(F.lit(float("-inf")), len(model.tags))
    return blocks.select(
        *dict.fromkeys([*BLOCK_KEYS, *keep, "symbol", "first", "last"]),
        F.size("symbol").alias("n_steps"),
        F.when(F.col("last") < 0, unreachable_scores)
        .otherwise(F.col("entry"))
        .alias("entry"),
    )


def decode_blocks(
    model: HiddenMarkovModel, sequences: Sequences, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each block's best-path segment as `(seq_id, block, keep, n_steps, path, log_prob)`.

    `log_prob` is cumulative to the block's end, so a sequence's score is the minimum over blocks.
    """
    runs = _build_constrained_runs(model, sequences, keep)
    return model.map_runs(runs, BLOCK_KEYS, [*keep, "n_steps"], PATH_SCHEMA, run_paths)


def path_aggregates() -> list[Column]:
    """Return aggregates that merge a sequence's blocks into `n_steps`, `path` and `log_prob`."""
    segments = F.sort_array(F.collect_list(F.struct("block", "path")))["path"]
    return [
        F.sum("n_steps").alias("n_steps"),
        F.flatten(segments).alias("path"),
        F.min("log_prob").alias("log_prob"),
    ]


def best_paths(model: HiddenMarkovModel, sequences: Sequences) -> DataFrame:
    """Return `(seq_id, n_steps, path, log_prob)`. Use `step_states` if a path won't fit one row."""
    return decode_blocks(model, sequences).groupBy("seq_id").agg(*path_aggregates())


def open_vocabulary_paths(model: HiddenMarkovModel, sequences: Sequences) -> DataFrame:
    """Return `(seq_id, n_unseen, path, log_prob)`, allowing out-of-vocabulary symbols.

    Null and unseen symbols are treated as equally likely in every state.
    """
    model = model.with_neutral_unseen()
    output_schema = f"{PATH_SCHEMA}, n_unseen bigint"
    runs = _build_constrained_runs(model, sequences, keep=())
    blocks = model.map_runs(
        runs, BLOCK_KEYS, ["n_steps"], output_schema, _decode_runs_with_unseen_counts
    )
    n_unseen = F.sum("n_unseen").alias("n_unseen")
    return blocks.groupBy("seq_id").agg(n_unseen, *path_aggregates()).drop("n_steps")


def best_scores(model: HiddenMarkovModel, sequences: Sequences) -> DataFrame:
    """Return `(seq_id, n_steps, last_state, log_prob)` for each sequence's best path."""
    last_state = F.max_by(F.element_at("path", -1), "block")
    return (
        decode_blocks(model, sequences)
        .groupBy("seq_id")
        .agg(
            F.sum("n_steps").alias("n_steps"),
            last_state.alias("last_state"),
            F.min("log_prob").alias("log_prob"),
        )
    )


def step_states(
    model: HiddenMarkovModel,
    sequences: Sequences,
    columns: Sequence[str] = ("t", "symbol"),
) -> DataFrame:
    """Return `(seq_id, columns, state)` per step; `state` is null if the sequence has no path."""
    states = F.coalesce("path", F.array().cast("array<bigint>")).alias("state")
    blocks = decode_blocks(model, sequences, columns)
    return blocks.select("seq_id", F.inline(F.arrays_zip(*columns, states)))


def decode_rows(
    model: HiddenMarkovModel, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `path` and `log_prob` to rows that each hold a non-empty sequence as a `symbol` array."""
    return model.map_runs(
        rows.select(*keys, "symbol"), keys, ["symbol"], PATH_SCHEMA, run_paths
    )


def trellis_cells(model: HiddenMarkovModel, sequences: Sequences) -> DataFrame:
    """Return `(seq_id, t, state, log_score, backpointer)`, using 0 for missing backpointers."""
    blocks = with_boundaries(model, sequences)
    runs = blocks.select(*BLOCK_KEYS, "t", "symbol", "entry", "entry_from")
    output_schema = "scores array<double>, pointers array<bigint>"
    cells = model.map_runs(
        runs, BLOCK_KEYS, ["t"], output_schema, _compute_run_trellis
    ).select(
        "seq_id", "t", "pointers", F.posexplode("scores").alias("cell", "log_score")
    )
    cell_index = F.col("cell")
    n_states = len(model.tags)
    return cells.select(
        "seq_id",
        F.col("t")[(cell_index / n_states).cast("int")].alias("t"),
        state_array(model.parameters.states)[cell_index % n_states].alias("state"),
        "log_score",
        F.col("pointers")[cell_index].alias("backpointer"),
    )


def likelihoods(model: HiddenMarkovModel, sequences: Sequences) -> DataFrame:
    """Return `(seq_id, log_likelihood, best_log_prob, confidence)` for each sequence.

    The likelihood sums over all paths. `confidence` is the best path's share of it, normalised
    by sequence length.
    """
    runs = with_boundaries(model, sequences, totals=True).select(
        *BLOCK_KEYS, "symbol", "entry", "entry_total", F.size("symbol").alias("n_steps")
    )
    output_schema = "total double, best double"
    blocks = model.map_runs(
        runs, BLOCK_KEYS, ["n_steps"], output_schema, _compute_run_likelihoods
    )
    total = F.max_by("total", "block")
    best = F.max_by("best", "block")
    confidence = F.when(best > float("-inf"), F.exp((best - total) / F.sum("n_steps")))
    return blocks.groupBy("seq_id").agg(
        total.alias("log_likelihood"),
        best.alias("best_log_prob"),
        confidence.alias("confidence"),
    )


def find_dead_ends(model: HiddenMarkovModel, sequences: Sequences) -> DataFrame:
    """Return `(seq_id, t, symbol, cause)` for each sequence's first unreachable step, if any."""
    runs = with_boundaries(model, sequences).select(*BLOCK_KEYS, "t", "symbol", "entry")
    output_schema = "n_alive int, emitted boolean"
    blocks = model.map_runs(
        runs, BLOCK_KEYS, ["t", "symbol"], output_schema, _find_run_dead_ends
    )
    step = F.col("n_alive")
    dead_end = F.struct(
        F.get("t", step).alias("t"),
        F.get("symbol", step).alias("symbol"),
        F.when(F.col("emitted"), "unreachable")
        .otherwise("unknown_symbol")
        .alias("cause"),
    )
    earliest = (
        blocks.filter(step < F.size("t"))
        .groupBy("seq_id")
        .agg(F.min(dead_end).alias("end"))
    )
    return earliest.select("seq_id", "end.*")


def least_likely(
    model: HiddenMarkovModel, sequences: Sequences, k: int = 100
) -> DataFrame:
    """Return `best_scores` for the k decodable sequences with the lowest per-step `log_prob`."""
    decodable = best_scores(model, sequences).filter(F.col("log_prob") > float("-inf"))
    return top_rows(
        decodable, [rounded_sort_key(F.col("log_prob") / F.col("n_steps")), "seq_id"], k
    )


def confusion_matrix(model: HiddenMarkovModel, observations: DataFrame) -> DataFrame:
    """Compute `(hand_state, decoded_state, n, share)` over steps labelled with a `hand_state`."""
    sequences = Sequences.of(observations, ["hand_state"], model.n_states)
    steps = step_states(model, sequences, ["hand_state"])
    counts = (
        steps.filter(F.col("hand_state").isNotNull())
        .groupBy("hand_state", F.col("state").alias("decoded_state"))
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("hand_state"))
    )


def emission_lattice(
    states: DataFrame, emissions: DataFrame, sequences: Sequences
) -> DataFrame:
    """Return `(seq_id, t, step, state, prob)` per step and state; `step` is a contiguous index."""
    probs_by_state = F.map_from_entries("emitters").alias("probs")
    probs = emitters_by_symbol(emissions).select("symbol", probs_by_state)
    steps = sequences.with_offsets().select(
        "seq_id",
        "offset",
        F.posexplode(F.arrays_zip("t", "symbol")).alias("pos", "observed"),
    )
    step = (F.col("offset") + F.col("pos")).cast("int")
    indexed_steps = steps.select("seq_id", "observed.*", step.alias("step"))
    all_states = F.explode(state_array([row.state for row in read_states(states)]))
    cells = (
        Lookup.of(probs, "symbol").join(indexed_steps).withColumn("state", all_states)
    )
    prob = F.coalesce(F.try_element_at("probs", F.col("state")), F.lit(0.0))
    return cells.select("seq_id", "t", "step", "state", prob.alias("prob"))
