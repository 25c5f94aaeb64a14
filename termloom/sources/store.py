"""Append-only Parquet tables for incremental jobs.

A table is a directory of write-once `batch=<name>` directories. A read is a plain scan of the
completed batches, in which Spark prunes partitions and a `groupBy` merges rows with the same key.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import KW_ONLY, dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.runtime.restarts import list_completed_attempts, write_once

Merge = Callable[[GroupedData], DataFrame]

_BATCH_NAME = re.compile(r"[\w-]+")


@dataclass(frozen=True)
class StoredTable:
    """A table of named batches. Appends are idempotent per batch name.

    Rows are partitioned by the optional integer `partition` expression to allow partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    _: KW_ONLY
    partition: Column | None = None

    def batches(self) -> dict[str, str]:
        """Return the directory of each completed batch, keyed by batch name."""
        batch_dirs = list_completed_attempts(self.spark, self.path, within="batch=*/")
        return {path.split("/")[-2].removeprefix("batch="): path for path in batch_dirs}

    def append(self, df: DataFrame, batch: str | int) -> None:
        if not _BATCH_NAME.fullmatch(str(batch)):
            raise ValueError(
                f"a batch name holds only letters, digits, - and _, not {batch!r}"
            )
        df = self._merged(df).select(self._columns)
        if self.partition is None:
            writer = df.write
        else:
            partitioned_df = df.withColumn("partition", self.partition).hint(
                "rebalance", "partition"
            )
            writer = partitioned_df.write.partitionBy("partition")
        write_once(self.spark, f"{self.path}/batch={batch}", writer.parquet)

    def read(
        self,
        batches: Iterable[str] | None = None,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the table, optionally restricted to the given batches or partitions."""
        completed = self.batches()
        batch_dirs = [
            completed[name] for name in (completed if batches is None else batches)
        ]
        schema = f"{self.schema}, batch string, attempt string, partition int"
        reader = self.spark.read.schema(schema)
        df = (reader.option("basePath", self.path) if batch_dirs else reader).parquet(
            *batch_dirs
        )
        if partitions is not None:
            df = df.filter(F.col("partition").isin(*partitions))
        return self._merged(df).select(self._columns)

    def compact_into(
        self, path: str, batch: str | int, batches: Iterable[str] | None = None
    ) -> StoredTable:
        """Write the result of `read` to a new single-batch table, leaving this table unchanged."""
        compacted = replace(self, path=path)
        compacted.append(self.read(batches), batch)
        return compacted

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _merged(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class KeyedTable(StoredTable):
    """A stored table that is merged on read to one row per key, so an append acts as an upsert.

    `merge` reduces each key's rows to a single row, e.g. by summing counts or keeping the latest.
    """

    keys: Sequence[str]
    merge: Merge

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df.groupBy(*self.keys))
