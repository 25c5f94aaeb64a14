"""A hidden Markov model loaded from DataFrames.

Missing transitions and emissions have probability 0. Probabilities are not normalised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from termloom.operators.hmm import trellis
from termloom.operators.lookup import Lookup
from termloom.runtime import arrow
from termloom.runtime.sizing import collect_bounded
from termloom.runtime.workspace import materialize

MAX_STATES = 1024


def read_states(states: DataFrame) -> list[Row]:
    """Collect the `(state, tag, start_prob)` rows to the driver, sorted by state."""
    rows = collect_bounded(
        states.select("state", "tag", "start_prob"), MAX_STATES, "states"
    )
    return sorted(rows)


def state_array(states: Sequence[int]) -> Column:
    return F.lit([int(state) for state in states]).cast("array<bigint>")


def emitters_by_symbol(emissions: DataFrame) -> DataFrame:
    """Group `(state, prob)` pairs with positive probability by symbol into `(symbol, emitters)`."""
    positive_emissions = emissions.filter(
        (F.col("prob") > 0) & F.col("symbol").isNotNull()
    )
    emitters = F.collect_list(F.struct("state", "prob"))
    return positive_emissions.groupBy("symbol").agg(emitters.alias("emitters"))


def check_probabilities(
    states: DataFrame, transitions: DataFrame, emissions: DataFrame
) -> None:
    """Raise `ValueError` if any probability is null, NaN or outside [0, 1]."""
    probabilities = (
        states.select(F.lit("start").alias("kind"), F.col("start_prob").alias("prob"))
        .union(transitions.select(F.lit("transition"), "prob"))
        .union(emissions.select(F.lit("emission"), "prob"))
    )
    is_invalid = ~F.col("prob").between(0, 1) | F.isnull("prob")
    if (
        invalid_row := probabilities.filter(is_invalid)
        .agg(F.min(F.struct("kind", "prob")))
        .first()[0]
    ):
        raise ValueError(
            f"{invalid_row.kind} probability {invalid_row.prob} lies outside 0 to 1"
        )


@dataclass(frozen=True)
class Parameters:
    """Executor-side model parameters: log probabilities indexed by position in `states`."""

    states: np.ndarray
    start: np.ndarray
    transitions: np.ndarray
    emitters: Broadcast | None
    floor: float = -np.inf
    unseen_is_neutral: bool = False

    def _emitters_by_step(self, batch: pa.RecordBatch) -> pa.Array:
        if self.emitters is None:
            return batch["emitters"].flatten()
        table = self.emitters.value
        symbol_indices = pc.index_in(batch["symbol"].flatten(), table["symbol"])
        return table["emitters"].take(symbol_indices).combine_chunks()

    def unseen(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the steps in `batch` whose symbol is null or emitted by no state."""
        return arrow.lengths(self._emitters_by_step(batch)) == 0

    def emissions(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the log emission probability for each step and state in a batch of runs."""
        step_emitters = self._emitters_by_step(batch)
        pairs = step_emitters.flatten()
        n_emitters = arrow.lengths(step_emitters)
        steps = np.repeat(np.arange(len(step_emitters)), n_emitters)
        states = np.searchsorted(self.states, arrow.values(pairs.field("state")))
        log_probs = np.full((len(step_emitters), len(self.states)), self.floor)
        log_probs[steps, states] = np.maximum(
            trellis.log(arrow.values(pairs.field("prob"))), self.floor
        )
        if self.unseen_is_neutral:
            log_probs[n_emitters == 0] = 0.0
        return log_probs


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with start and transition probabilities held in memory.

    Emissions are also held in memory if they are small enough to broadcast.
    """

    parameters: Parameters
    tags: Sequence[str]
    emitters: Lookup

    @classmethod
    def of(
        cls, states: DataFrame, transitions: DataFrame, emissions: DataFrame
    ) -> HiddenMarkovModel:
        """Validate and load `(state, tag, start_prob)`, `(from_state, to_state, prob)` and
        `(state, symbol, prob)` rows.
        """
        check_probabilities(states, transitions, emissions)
        # Represent a model with no states as a single unreachable state.
        state_rows = read_states(states) or [Row(state=0, tag="", start_prob=0.0)]
        state_ids = [row.state for row in state_rows]
        valid_transitions = transitions.filter(
            F.col("from_state").isin(state_ids) & F.col("to_state").isin(state_ids)
        )
        state_to_index = {state: index for index, state in enumerate(state_ids)}
        transition_matrix = np.zeros((len(state_ids), len(state_ids)))
        for transition in collect_bounded(
            valid_transitions, len(state_ids) ** 2, "transitions between these states"
        ):
            transition_matrix[
                state_to_index[transition.from_state],
                state_to_index[transition.to_state],
            ] = transition.prob
        symbol_emitters = emitters_by_symbol(
            emissions.filter(F.col("state").isin(state_ids))
        )
        emitters = Lookup.of(symbol_emitters, "symbol")
        sc = states.sparkSession.sparkContext
        parameters = Parameters(
            states=np.array(state_ids, np.int64),
            start=trellis.log(np.array([row.start_prob for row in state_rows])),
            transitions=trellis.log(transition_matrix),
            emitters=sc.broadcast(emitters.table.toArrow()) if emitters.small else None,
        )
        return cls(parameters, [row.tag for row in state_rows], emitters)

    @property
    def n_states(self) -> int:
        return len(self.parameters.states)

    def with_floor(self, log_floor: float) -> HiddenMarkovModel:
        """Return a copy with log probabilities floored at `log_floor`, so a path always exists."""
        floored = replace(
            self.parameters,
            start=np.maximum(self.parameters.start, log_floor),
            transitions=np.maximum(self.parameters.transitions, log_floor),
            floor=log_floor,
        )
        return replace(self, parameters=floored)

    def with_neutral_unseen(self) -> HiddenMarkovModel:
        """Return a copy in which every state emits null and unseen symbols with probability 1.

        These symbols are then tagged from context alone.
        """
        return replace(
            self, parameters=replace(self.parameters, unseen_is_neutral=True)
        )

    def tag_of(self, state: Column) -> Column:
        tags_by_state = F.map_from_arrays(
            state_array(self.parameters.states), F.lit(list(self.tags))
        )
        return F.try_element_at(tags_by_state, state)

    def map_runs(
        self,
        runs: DataFrame,
        keys: Sequence[str],
        keep: Sequence[str],
        output_schema: str,
        compute: Callable[
            [Parameters, pa.RecordBatch], Sequence[np.ndarray | pa.Array]
        ],
        cells_per_step: int | None = None,
    ) -> DataFrame:
        """Apply `compute` to batches of rows that hold a run of steps as a `symbol` array.

        `keys` must uniquely identify a row. The result contains `keys`, the `keep` columns and
        the computed columns declared in `output_schema`.
        """
        parameters = self.parameters
        n_states = len(self.tags)
        step_cells = cells_per_step or 4 * n_states
        return arrow.map_rows(
            runs if self.emitters.small else self._join_emitters(runs, keys),
            [*keys, *keep],
            output_schema,
            compute=lambda batch: compute(parameters, batch),
            cells=lambda batch: arrow.lengths(batch["symbol"]) * step_cells
            + n_states**2,
        )

    def _join_emitters(self, runs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join per-step `emitters` onto each run when the model is too large to broadcast."""
        runs = materialize(runs)
        symbols = runs.select(*keys, F.posexplode("symbol").alias("pos", "symbol"))
        steps = self.emitters.join(symbols)
        sorted_emitters = F.sort_array(F.collect_list(F.struct("pos", "emitters")))[
            "emitters"
        ]
        return runs.join(
            steps.groupBy(*keys).agg(sorted_emitters.alias("emitters")), list(keys)
        )
