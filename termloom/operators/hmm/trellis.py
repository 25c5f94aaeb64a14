"""The Viterbi and forward recurrences in log space, vectorised over many short runs of steps.

Runs are concatenated: `emissions` has one row per step and one column per state, and `lengths`
holds each run's length. `transitions` is one shared `[from, to]` matrix or one matrix per run.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from termloom.functions.arrays import TIE_TOLERANCE


def log(probabilities: np.ndarray) -> np.ndarray:
    """Return the natural logarithm, with -inf for 0."""
    with np.errstate(divide="ignore"):
        return np.log(probabilities)


def log_sum(scores: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp along the first axis."""
    shift = np.maximum(scores.max(axis=0), np.finfo(float).min)
    return shift + log(np.exp(scores - shift).sum(axis=0))


def first_argmax(scores: np.ndarray) -> np.ndarray:
    """Return the argmax along the last axis; ties within tolerance go to the lowest index."""
    return (scores >= scores.max(axis=-1, keepdims=True) - TIE_TOLERANCE).argmax(
        axis=-1
    )


def last_rows(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - 1


def first_rows(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _sort_runs_by_length(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return run indices, longest first, their first rows, and the active run count per step."""
    run_order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[run_order], -np.arange(lengths.max(initial=0))
    )
    return run_order, first_rows(lengths)[run_order], active_counts


def _broadcast_transitions(transitions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.broadcast_to(transitions, (len(lengths), *transitions.shape[-2:]))


def forward(
    initial_scores: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
    lengths: np.ndarray,
    combine: Callable[[np.ndarray], np.ndarray] = np.maximum.reduce,
) -> np.ndarray:
    """Compute Viterbi scores per step and state, or forward scores if `combine` is `log_sum`.

    `initial_scores` holds the score of entering each state at a run's first step.
    """
    run_order, starts, active_counts = _sort_runs_by_length(lengths)
    run_transitions = (
        transitions[run_order] if transitions.ndim == 3 else transitions[None]
    ).transpose(1, 0, 2)
    scores = emissions.copy()
    scores[first_rows(lengths)] += initial_scores
    for step, n_runs in enumerate(active_counts[1:], start=1):
        rows = starts[:n_runs] + step
        path_scores = np.add(
            scores[rows - 1].T[:, :, None], run_transitions[:, :n_runs], order="C"
        )
        scores[rows] += combine(path_scores)
    return scores


def backtrace(
    scores: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    last_states: np.ndarray,
) -> np.ndarray:
    """Return each run's best path ending in its given last state, as one state per step."""
    run_order, starts, active_counts = _sort_runs_by_length(lengths)
    run_transitions = _broadcast_transitions(transitions, lengths)
    path = np.empty(len(scores), np.int32)
    path[last_rows(lengths)] = last_states
    for step in range(len(active_counts) - 1, 0, -1):
        rows = starts[: active_counts[step]] + step
        path[rows - 1] = first_argmax(
            scores[rows - 1] + run_transitions[run_order[: len(rows)], :, path[rows]]
        )
    return path


def all_backtraces(pointers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the best path ending in each state, one per column, from `backpointers` output."""
    _, starts, active_counts = _sort_runs_by_length(lengths)
    paths = np.empty_like(pointers)
    paths[last_rows(lengths)] = np.arange(pointers.shape[1])
    for step in range(len(active_counts) - 1, 0, -1):
        rows = starts[: active_counts[step]] + step
        paths[rows - 1] = pointers[rows[:, None], paths[rows]]
    return paths


def backpointers(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the best predecessor per step and state; -1 for first steps and unreachable states."""
    run_transitions = _broadcast_transitions(transitions, lengths)
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    has_predecessor = np.isfinite(scores)
    has_predecessor[first_rows(lengths)] = False
    pointers = np.full(scores.shape, -1, np.int32)
    for state in range(scores.shape[1]):
        rows = np.flatnonzero(has_predecessor[:, state])
        pointers[rows, state] = first_argmax(
            scores[rows - 1] + run_transitions[run_ids[rows], :, state]
        )
    return pointers
