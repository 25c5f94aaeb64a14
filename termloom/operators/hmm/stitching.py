"""Exact decoding of sequences of any length, as a parallel scan over their blocks.

Each block is summarised by states-by-states matrices, its segment scores, which compose
associatively (Hassan, Särkkä and García-Fernández, 2021). Tasks compute them block by block.
An up-sweep merges groups of segments, level by level, until a sequence fits in one small group.
A down-sweep then gives each block its incoming scores and the states at which the best path
enters and leaves it, so that every block can be decoded independently.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.functions.arrays import TIE_TOLERANCE
from termloom.operators.hmm import trellis
from termloom.operators.hmm.model import HiddenMarkovModel, Parameters
from termloom.operators.hmm.sequences import BLOCK_KEYS, Sequences
from termloom.runtime import arrow
from termloom.runtime.workspace import materialize

_SEGMENT_SCHEMA = "best array<double>, total array<double>, preference array<bigint>"
_BOUNDARY_SCHEMA = (
    "entry array<double>, entry_total array<double>, entry_from array<bigint>, "
    "previous bigint, first bigint, last bigint"
)
NO_STATE = -1


class Boundary(NamedTuple):
    """The boundary conditions needed to decode a segment independently. States are indices."""

    # Viterbi (best path) and forward (all paths) scores for entering each state at the first step.
    entry: np.ndarray
    entry_total: np.ndarray
    # Each state's backpointer at the first step.
    entry_from: np.ndarray
    # The best path's state just before the segment, at its first step and at its last step.
    previous: int = NO_STATE
    first: int = NO_STATE
    last: int = NO_STATE


class SegmentScores(NamedTuple):
    """Path scores for a segment, indexed by first state (row) and last state (column).

    `best` is the log probability of the best path and `total` that of all paths. `preference`
    ranks each column's best paths for tie-breaking: lowest state first, comparing from the end.
    """

    best: np.ndarray
    total: np.ndarray
    preference: np.ndarray

    def then(self, other: SegmentScores) -> SegmentScores:
        """Compose with a segment that starts at this segment's last step."""
        path_scores = self.best.T[:, :, None] + other.best[:, None, :]
        best = path_scores.max(axis=0)
        n_states = len(best)
        is_tied = path_scores >= best - TIE_TOLERANCE
        mid_states = np.where(is_tied, other.preference[:, None, :], n_states).argmin(
            axis=0
        )
        suffix_rank = np.take_along_axis(other.preference, mid_states, axis=0)
        prefix_rank = np.take_along_axis(self.preference, mid_states, axis=1)
        total = trellis.log_sum(self.total.T[:, :, None] + other.total[:, None, :])
        return SegmentScores(
            best,
            total,
            (suffix_rank * n_states + prefix_rank).argsort(axis=0).argsort(axis=0),
        )


def _score_blocks(
    model: Parameters, batch: pa.RecordBatch, totals: bool
) -> list[pa.Array]:
    """Score each block by decoding it from every state that can emit its first symbol."""
    n_states = len(model.states)
    block_sizes = arrow.lengths(batch["symbol"])
    emissions = model.emissions(batch)
    blocks, first_states = np.nonzero(
        np.isfinite(emissions[trellis.first_rows(block_sizes)])
    )
    lengths = block_sizes[blocks]
    offsets = np.repeat(
        trellis.first_rows(block_sizes)[blocks] - trellis.first_rows(lengths), lengths
    )
    forward_args = (
        model.transitions,
        emissions[np.arange(len(offsets)) + offsets],
        lengths,
    )
    initial_scores = trellis.log(np.eye(n_states))[first_states]
    scores = trellis.forward(initial_scores, *forward_args)
    pointers = trellis.backpointers(scores, model.transitions, lengths)
    paths = trellis.all_backtraces(pointers, lengths)

    shape = (len(block_sizes), n_states, n_states)
    best = np.full(shape, -np.inf)
    total = np.full(shape, -np.inf)
    preference = np.zeros(shape, int)
    ends = trellis.last_rows(lengths)
    best[blocks, first_states] = scores[ends]
    if totals:
        total[blocks, first_states] = trellis.forward(
            initial_scores, *forward_args, trellis.log_sum
        )[ends]
    # A block's runs are contiguous, and `lexsort` compares their paths from the last step back.
    for block, run, n_runs in zip(
        *np.unique(blocks, return_index=True, return_counts=True)
    ):
        candidate_paths = paths[
            ends[run] + 1 - block_sizes[block] : ends[run + n_runs - 1] + 1
        ]
        order = np.lexsort(
            candidate_paths.reshape(n_runs, -1, n_states).transpose(1, 2, 0)
        )
        preference[block, first_states[run : run + n_runs]] = order.argsort(axis=1).T
    return [
        arrow.matrix_to_list_array(values.reshape(len(block_sizes), -1))
        for values in (best, total, preference)
    ]


def _read_segments(group: pa.Table, n_states: int) -> list[SegmentScores]:
    fields = [
        arrow.values(group[name]).reshape(-1, n_states, n_states)
        for name in SegmentScores._fields
    ]
    return [SegmentScores(*matrices) for matrices in zip(*fields)]


def _merge_segments(transitions: np.ndarray, group: pa.Table) -> pa.Table:
    """Merge a group of consecutive segments into one parent segment."""
    transition = SegmentScores(
        transitions, transitions, np.indices(transitions.shape)[0]
    )
    segments = _read_segments(group.sort_by("block"), len(transitions))
    merged = reduce(lambda acc, segment: acc.then(transition).then(segment), segments)
    matrices = {
        name: pa.array([matrix.ravel()]) for name, matrix in merged._asdict().items()
    }
    return pa.table(
        {"seq_id": group["seq_id"][:1], "block": group["parent"][:1], **matrices}
    )


def _sweep_forward(
    initial_boundary: Boundary, segments: list[SegmentScores], transitions: np.ndarray
) -> tuple[list[Boundary], np.ndarray]:
    """Return each segment's incoming scores and the best scores at the end of the last one."""
    boundaries = [initial_boundary]
    for segment in segments:
        best = (boundaries[-1].entry[:, None] + segment.best).max(axis=0)
        total = trellis.log_sum(boundaries[-1].entry_total[:, None] + segment.total)
        next_scores = best + transitions.T
        next_total = trellis.log_sum(total[:, None] + transitions)
        boundaries.append(
            Boundary(
                next_scores.max(axis=1), next_total, trellis.first_argmax(next_scores)
            )
        )
    return boundaries[:-1], best


def _sweep_backward(
    boundaries: list[Boundary], segments: list[SegmentScores], last: int
) -> list[Boundary]:
    """Backtrace from state `last`, filling in the best path's states at each boundary."""
    resolved = []
    for boundary, segment in zip(reversed(boundaries), reversed(segments)):
        tie_order = segment.preference[:, last].argsort()
        first = tie_order[
            trellis.first_argmax((boundary.entry + segment.best[:, last])[tie_order])
        ]
        previous = boundary.entry_from[first]
        resolved.append(boundary._replace(previous=previous, first=first, last=last))
        last = previous
    return resolved[::-1]


def _resolve_group_boundaries(
    start: np.ndarray, transitions: np.ndarray, group: pa.Table
) -> pa.Table:
    """Compute each segment's boundary from its parent's boundary or the model's start scores."""
    group = group.sort_by("block")
    segments = _read_segments(group, len(start))
    if "entry" in group.column_names:
        initial_boundary = Boundary(
            *[arrow.values(group[name][:1]) for name in Boundary._fields[:3]]
        )
        boundaries, _ = _sweep_forward(initial_boundary, segments, transitions)
        last = group["last"][0].as_py()
    else:
        initial_boundary = Boundary(start, start, np.full(len(start), NO_STATE))
        boundaries, final_scores = _sweep_forward(
            initial_boundary, segments, transitions
        )
        last = (
            trellis.first_argmax(final_scores)
            if np.isfinite(final_scores).any()
            else NO_STATE
        )
    if last != NO_STATE:
        boundaries = _sweep_backward(boundaries, segments, last)
    columns = [*group.select(BLOCK_KEYS).columns, *map(pa.array, zip(*boundaries))]
    return pa.table(columns, names=[*BLOCK_KEYS, *Boundary._fields])


def _compute_boundaries(
    model: Parameters, segments: DataFrame, span: int, fan_out: int
) -> DataFrame:
    start = model.start
    transitions = model.transitions
    schema = f"{segments.select(*BLOCK_KEYS).schema.toDDL()}, {_BOUNDARY_SCHEMA}"
    if span < fan_out:
        groups = segments.groupBy("seq_id")
    else:
        children = materialize(segments).withColumn(
            "parent", F.floor(F.col("block") / fan_out)
        )
        parents = children.groupBy("seq_id", "parent").applyInArrow(
            lambda group: _merge_segments(transitions, group), segments.schema
        )
        parent_boundaries = _compute_boundaries(
            model, parents, span // fan_out + 1, fan_out
        )
        joined = children.join(
            parent_boundaries.withColumnRenamed("block", "parent"), ["seq_id", "parent"]
        )
        groups = joined.groupBy("seq_id", "parent")
    return groups.applyInArrow(
        lambda group: _resolve_group_boundaries(start, transitions, group), schema
    )


def with_boundaries(
    model: HiddenMarkovModel, sequences: Sequences, totals: bool = False
) -> DataFrame:
    """Return the blocks with `Boundary` columns, which are null for sequences within block 0.

    Summing over all paths dominates the cost, so `entry_total` is only valid if `totals` is set.
    """
    if sequences.span == 0:
        fields = StructType.fromDDL(_BOUNDARY_SCHEMA)
        return sequences.blocks.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in fields}
        )
    matrix_cells = len(model.tags) ** 2
    runs = sequences.long_blocks.select(*BLOCK_KEYS, "symbol")
    score_blocks = partial(_score_blocks, totals=totals)
    segments = model.map_runs(
        runs, BLOCK_KEYS, [], _SEGMENT_SCHEMA, score_blocks, matrix_cells
    )
    fan_out = max(
        3, min(sequences.block_steps, arrow.CELL_BUDGET // (3 * matrix_cells))
    )
    boundaries = _compute_boundaries(
        model.parameters, segments, sequences.span, fan_out
    )
    return sequences.blocks.join(boundaries, BLOCK_KEYS, "left")
