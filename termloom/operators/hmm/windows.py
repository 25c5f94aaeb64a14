"""Tagging in overlapping windows, so that an undecodable word only affects nearby words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.hmm.decoding import PATH_SCHEMA, run_paths
from termloom.operators.hmm.model import HiddenMarkovModel
from termloom.operators.hmm.sequences import Sequences

# Below any valid path's score in a window, so zero-probability steps are used only if unavoidable.
_LOG_FLOOR = -1e6


def _build_windows(sequences: Sequences, core: int, margin: int) -> DataFrame:
    """Return `(seq_id, window, t, symbol)` windows of `core` steps plus `margin` on each side."""
    offset, window = F.col("offset"), F.col("window")
    first_window = F.greatest(F.floor((offset - margin) / core), F.lit(0))
    last_window = F.floor((offset + F.size("t") - 1 + margin) / core)
    start = F.greatest(window * core - margin - offset, F.lit(0))
    length = (window + 1) * core + margin - offset - start

    def slice_to_window(name: str) -> Column:
        return F.slice(name, (start + 1).cast("int"), length.cast("int")).alias(name)

    slices = F.sort_array(
        F.collect_list(
            F.struct("block", slice_to_window("t"), slice_to_window("symbol"))
        )
    )
    return (
        sequences.with_offsets()
        .withColumn("window", F.explode(F.sequence(first_window, last_window)))
        .groupBy("seq_id", "window")
        .agg(*[F.flatten(slices[name]).alias(name) for name in ("t", "symbol")])
    )


def windowed_states(
    model: HiddenMarkovModel, sequences: Sequences, core: int = 192, margin: int = 64
) -> DataFrame:
    """Decode `(seq_id, t, state)` rows using only words fewer than `core + margin` steps away.

    Candidate paths converge within a few words, so this nearly always matches exact decoding. It
    also tags sequences that have no valid path.
    """
    is_first = F.col("window") == 0
    left_margin = F.when(is_first, 0).otherwise(margin)
    uniform_scores = F.array_repeat(F.lit(0.0), len(model.tags))
    runs = _build_windows(sequences, core, margin).filter(F.size("t") > left_margin)
    runs = runs.withColumn("entry", F.when(~is_first, uniform_scores))
    floored_model = model.with_floor(_LOG_FLOOR)
    decoded = floored_model.map_runs(
        runs, ["seq_id", "window"], ["t"], PATH_SCHEMA, run_paths
    )
    steps = F.arrays_zip("t", F.col("path").alias("state"))
    return decoded.select("seq_id", F.inline(F.slice(steps, left_margin + 1, core)))
