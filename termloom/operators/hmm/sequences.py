"""Observation sequences, split into blocks so that no task has to load an entire long sequence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.operators.lookup import Lookup
from termloom.runtime.arrow import CELL_BUDGET
from termloom.runtime.workspace import materialize

BLOCK_KEYS = ["seq_id", "block"]
BLOCK_STEPS_SETTING = "spark.termloom.hmm.blockSteps"
DEFAULT_BLOCK_STEPS = 1024


def steps_per_block(spark: SparkSession, n_states: int) -> int:
    """Return the configured block size, capped as stitching holds `n_states**2` values per step."""
    configured_steps = int(
        spark.conf.get(BLOCK_STEPS_SETTING, str(DEFAULT_BLOCK_STEPS))
    )
    return min(configured_steps, CELL_BUDGET // max(n_states, 1) ** 2)


def _pack_blocks(steps: DataFrame, columns: Sequence[str]) -> DataFrame:
    # `collect_set` deduplicates redelivered rows before the shuffle, however many there are.
    packed = steps.groupBy(*BLOCK_KEYS).agg(
        F.collect_set(F.struct(*columns)).alias("steps")
    )
    ordered = packed.withColumn("steps", F.sort_array("steps"))
    return ordered.select(
        *BLOCK_KEYS, *[F.col("steps")[name].alias(name) for name in columns]
    )


@dataclass(frozen=True)
class Sequences:
    """Sequences stored as `(seq_id, block, t, symbol, ...)` rows, with arrays ordered by step.

    Each block covers a fixed range of `t`, which bounds its size without counting or sorting whole
    sequences. Most sequences fit in block 0; the blocks of the rest also appear in `long_blocks`.
    `span` is an upper bound on the distance between two blocks of the same sequence.
    """

    blocks: DataFrame
    long_blocks: DataFrame
    span: int
    block_steps: int

    @classmethod
    def of(
        cls,
        observations: DataFrame,
        extra_columns: Sequence[str] = (),
        n_states: int = 1,
    ) -> Sequences:
        """Pack `(seq_id, t, symbol)` rows into blocks.

        Rows with the same `(seq_id, t)` are assumed to be exact duplicates.
        """
        block_steps = steps_per_block(observations.sparkSession, n_states)
        columns = ["t", "symbol", *extra_columns]
        t = F.col("t")
        steps = observations.select(
            "seq_id", F.floor(t / block_steps).alias("block"), *columns
        )
        block_span = F.greatest(F.max("block"), F.lit(0)) - F.least(
            F.min("block"), F.lit(0)
        )
        long_sequences = (
            steps.filter((t < 0) | (t >= block_steps))
            .groupBy("seq_id")
            .agg(block_span.alias("span"))
        )
        long_ids, (span,) = Lookup.measured(
            materialize(long_sequences), ["seq_id"], F.max("span")
        )
        long_steps = (
            long_ids.join(steps, "left_semi") if span else steps.filter(F.lit(False))
        )
        return cls(
            _pack_blocks(steps, columns),
            _pack_blocks(long_steps, columns),
            span or 0,
            block_steps,
        )

    def stored(self) -> Sequences:
        """Return a copy with materialized blocks, so repeated decoding does not recompute them."""
        blocks = materialize(self.blocks)
        long_blocks = materialize(self.long_blocks)
        return replace(self, blocks=blocks, long_blocks=long_blocks)

    def with_offsets(self) -> DataFrame:
        """Return the blocks with `offset`, the number of steps in the sequence's earlier blocks."""
        sizes = self.long_blocks.select(*BLOCK_KEYS, F.size("t").alias("size"))
        cumulative_size = F.sum("size").over(
            Window.partitionBy("seq_id").orderBy("block")
        )
        offsets = sizes.select(
            *BLOCK_KEYS, (cumulative_size - F.col("size")).alias("offset")
        )
        return self.blocks.join(offsets, BLOCK_KEYS, "left").fillna({"offset": 0})
