"""Base class and shared helpers for the streaming jobs.

These jobs accept arbitrarily late data, so a watermark could never evict their state. State is
kept in stored tables instead, by batch id: a batch that Spark replays after a restart writes only
the missing output, and each batch pre-aggregates hot keys before the shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termloom.operators.lookup import Lookup
from termloom.runtime import files
from termloom.runtime.workspace import materialize
from termloom.sources.store import KeyedTable, Merge, StoredTable

INITIAL_BATCH_ID = "start"

_CHECKPOINT_DIR = "checkpoint"
_ID_RANGE_BITS = 16
_WEEK_SECONDS = 7 * 24 * 3600
_MAX_PARTITIONS = 1024


class StreamJob(ABC):
    """A streaming job whose checkpoint and stored tables must share one output directory."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._tables: list[StoredTable] = []

    def table(
        self, name: str, schema: str, partition: Column | None = None
    ) -> StoredTable:
        table = StoredTable(
            self.spark, f"{self.output_dir}/{name}", schema, partition=partition
        )
        self._tables.append(table)
        return table

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], merge: Merge
    ) -> KeyedTable:
        table = KeyedTable(self.spark, f"{self.output_dir}/{name}", schema, keys, merge)
        self._tables.append(table)
        return table

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, even after a partial run."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` or, if omitted, with `availableNow`."""
        checkpoint = f"{self.output_dir}/{_CHECKPOINT_DIR}"
        has_run = any(
            get_latest_batch_id(table) != INITIAL_BATCH_ID for table in self._tables
        )
        if has_run and not files.exists(self.spark, checkpoint):
            # Batch ids would reset, and new batches would be mistaken for ones already written.
            raise RuntimeError(
                f"{checkpoint} is missing; start again in a new output folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.start(checkpointLocation=checkpoint)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def compact_into(self, output_dir: str) -> None:
        """Compact a stopped job's state into a new directory to resume from, one batch per table.

        Each table keeps its latest batch id, so an interrupted batch is still completed on replay.
        """
        files.require_path_absent(self.spark, output_dir)
        self._compact_state(output_dir)
        # Copy the checkpoint last, so that a job cannot resume from an incomplete compaction.
        checkpoints = (
            f"{base_dir}/{_CHECKPOINT_DIR}"
            for base_dir in (self.output_dir, output_dir)
        )
        files.copy_small_folder(self.spark, *checkpoints)

    def _compact_state(self, output_dir: str) -> None:
        for table in self._tables:
            path = output_dir + table.path.removeprefix(self.output_dir)
            table.compact_into(
                path, get_latest_batch_id(table), self._needed_batches(table)
            )

    def _needed_batches(self, table: StoredTable) -> Iterable[str]:
        return table.batches()


def get_latest_batch_id(table: StoredTable) -> str:
    """Return the table's highest completed batch id, or `INITIAL_BATCH_ID` if there is none."""
    return max(filter(str.isdigit, table.batches()), key=int, default=INITIAL_BATCH_ID)


def id_range_partition(column: str) -> Column:
    """Return a partition number per id range. The modulo caps the partition count for sparse ids."""
    return F.pmod(F.shiftright(column, _ID_RANGE_BITS), _MAX_PARTITIONS)


def week_partition(column: str) -> Column:
    """Return a weekly partition number for a timestamp column."""
    return F.pmod(F.floor(F.unix_seconds(column) / _WEEK_SECONDS), _MAX_PARTITIONS)


def read_matching_rows(
    table: StoredTable, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the stored rows whose keys occur in the batch, scanning only the batch's partitions.

    Rows with equal keys must belong to the same partition.
    """
    if not table.batches():
        return table.read().filter(F.lit(False))
    batch_keys = materialize(
        batch_df.select(*keys, table.partition.alias("partition")).distinct()
    )
    lookup, (partitions,) = Lookup.measured(
        batch_keys, keys, F.collect_set("partition")
    )
    return lookup.join(table.read(partitions=partitions), "left_semi")


def unseen(batch_df: DataFrame, table: StoredTable, keys: Sequence[str]) -> DataFrame:
    """Return the batch rows whose keys are not in the table yet. Expects one row per key."""
    return batch_df.join(
        read_matching_rows(table, batch_df, keys).select(*keys), list(keys), "left_anti"
    )
