"""Viterbi decoding of lattices: rows with their own model and per-step emission probabilities.

A row holds `start_probs` (N values), `transition_probs` (N by N, from row to column) and
`emission_probs` (N states by T steps). Rows are independent, so decoding needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.hmm import trellis
from termloom.runtime import arrow
from termloom.runtime.partitioning import repartition_if_small

_INPUT_COLUMNS = ["start_probs", "transition_probs", "emission_probs"]
_OUTPUT_SCHEMA = (
    "path array<int>, log_prob double, "
    "log_scores array<array<double>>, backpointers array<array<int>>"
)


def _has_shape(matrix: str, n_rows: Column, n_columns: Column) -> Column:
    row_lengths_match = F.forall(matrix, lambda row: F.array_size(row) == n_columns)
    return (F.array_size(matrix) == n_rows) & (n_columns > 0) & row_lengths_match


def _are_probabilities(values: Column) -> Column:
    # NaN sorts above every number, so it fails the range check. `array_contains` detects nulls:
    # it returns null if the searched value is absent and any element is null.
    in_range = (F.array_min(values) >= 0) & (F.array_max(values) <= 1)
    return in_range & ~F.array_contains(values, -1.0)


def lattice_validation_error() -> Column:
    """Return a row's first validation error, or null if the row is valid."""
    n_states = F.array_size("start_probs")
    n_steps = F.array_size(F.get("emission_probs", 0))
    values = F.concat(
        "start_probs", F.flatten("transition_probs"), F.flatten("emission_probs")
    )
    checks = {
        "no states": n_states > 0,
        "transitions are not N by N": _has_shape(
            "transition_probs", n_states, n_states
        ),
        "emissions are not N by T": _has_shape("emission_probs", n_states, n_steps),
        "a value is not a probability": _are_probabilities(values),
    }
    return F.coalesce(
        *[F.when(~check.eqNullSafe(True), error) for error, check in checks.items()]
    )


def invalid_lattices(lattices: DataFrame) -> DataFrame:
    """Return the invalid rows with their validation error in an added `problem` column."""
    return lattices.withColumn("problem", lattice_validation_error()).filter(
        F.col("problem").isNotNull()
    )


def _count_emission_cells(batch: pa.RecordBatch) -> np.ndarray:
    n_states = arrow.lengths(batch["start_probs"])
    return (
        n_states
        * arrow.lengths(batch["emission_probs"].flatten())[trellis.first_rows(n_states)]
    )


def _decode_same_size(batch: pa.RecordBatch, n_states: int) -> list[pa.Array]:
    start, transitions, emissions = (
        trellis.log(arrow.values(batch[name])) for name in _INPUT_COLUMNS
    )
    start = start.reshape(-1, n_states)
    transitions = transitions.reshape(-1, n_states, n_states)
    lengths = _count_emission_cells(batch) // n_states
    # Storage is state-major but the recurrences are step-major; `flat_indices` maps between them.
    offsets = np.repeat(trellis.first_rows(lengths), lengths)
    widths = np.repeat(lengths, lengths)
    steps = np.arange(len(offsets)) - offsets
    flat_indices = (offsets * n_states + steps)[:, None] + np.outer(
        widths, np.arange(n_states)
    )

    def to_state_major(step_major: np.ndarray) -> pa.Array:
        flat = np.empty(step_major.size, step_major.dtype)
        flat[flat_indices] = step_major
        rows = arrow.to_list_array(flat, np.repeat(lengths, n_states))
        return arrow.to_list_array(rows, np.full(len(batch), n_states))

    scores = trellis.forward(start, transitions, emissions[flat_indices], lengths)
    final_scores = scores[trellis.last_rows(lengths)]
    last_states = trellis.first_argmax(final_scores)
    log_prob = final_scores[np.arange(len(batch)), last_states]
    path = trellis.backtrace(scores, transitions, lengths, last_states)
    pointers = np.maximum(trellis.backpointers(scores, transitions, lengths), 0)
    paths = arrow.to_list_array(path, lengths, np.isinf(log_prob))
    return [paths, pa.array(log_prob), to_state_major(scores), to_state_major(pointers)]


def _decode(batch: pa.RecordBatch) -> list[pa.Array]:
    n_states = arrow.lengths(batch["start_probs"])
    decoded_groups = [
        _decode_same_size(batch.filter(n_states == n), n) for n in np.unique(n_states)
    ]
    row_order = n_states.argsort(kind="stable").argsort()
    return [pa.concat_arrays(column).take(row_order) for column in zip(*decoded_groups)]


def decode_lattices(lattices: DataFrame, key: str = "lattice_id") -> DataFrame:
    """Decode the valid rows into `(key, status, path, log_prob, log_scores, backpointers)`.

    States are zero-indexed, and both matrices are N by T. `status` is `ok` or `impossible`.
    """
    valid_lattices = repartition_if_small(
        lattices.filter(lattice_validation_error().isNull()).select(
            key, *_INPUT_COLUMNS
        )
    )
    decoded = arrow.map_rows(
        valid_lattices,
        [key],
        _OUTPUT_SCHEMA,
        _decode,
        lambda batch: 8 * _count_emission_cells(batch),
    )
    status = F.when(F.isnull("path"), "impossible").otherwise("ok")
    return decoded.select(key, status.alias("status"), *decoded.columns[1:])
