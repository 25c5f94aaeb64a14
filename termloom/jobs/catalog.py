"""A persistent catalog with one row per paper id, updated incrementally from CSV deliveries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from termloom.operators.lookup import Lookup
from termloom.runtime import files
from termloom.runtime.workspace import materialize
from termloom.sources import deliveries
from termloom.sources.store import KeyedTable, StoredTable
from termloom.sources.tables import read_table

_FIRST_BATCH = "start"
_FIELDS = ["year", "title", "abstract", "full_text"]
# The latest record takes precedence. Initial rows have a null delivery time, which sorts first.
_PRECEDENCE = ["delivered_at", "file_id", "record_no"]
_SCHEMA = (
    f"{deliveries.PAPER_SCHEMA}, "
    "delivered_at timestamp, file_id bigint, record_no bigint, in_papers boolean"
)


def _newest(versions: GroupedData) -> DataFrame:
    latest = F.max_by(F.struct(*_FIELDS, *_PRECEDENCE), F.struct(*_PRECEDENCE))
    merged = versions.agg(
        latest.alias("winner"), F.bool_or("in_papers").alias("in_papers")
    )
    return merged.select("source_id", "winner.*", "in_papers")


class PaperCatalog:
    """Paper catalog that tracks row provenance, making merges idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, f"{path}/papers", _SCHEMA, ["source_id"], _newest
        )
        self.taken = StoredTable(
            spark, f"{path}/files", "file_id bigint, delivered_at timestamp"
        )

    def start(self, papers: DataFrame) -> None:
        """Initialize the catalog with the last `papers` row per id, unless already initialized."""
        provenance = {
            "delivered_at": F.lit(None).cast("timestamp"),
            "file_id": F.lit(None).cast("bigint"),
            "record_no": F.col("paper_no"),
            "in_papers": F.lit(True),
        }
        self.table.append(
            papers.dropna(subset=["source_id"]).withColumns(provenance), _FIRST_BATCH
        )

    def merge(self, delivered: DataFrame, rejected_dir: str) -> None:
        """Upsert records from unprocessed paper files and quarantine malformed files.

        Readers see the previous state until the upsert completes.
        """
        processed = self.taken.read()
        batch_id = uuid.uuid4().hex
        new_files = materialize(delivered.select(processed.columns).subtract(processed))
        id_bounds = F.min("file_id"), F.max("file_id")
        lookup, (min_id, max_id) = Lookup.measured(
            new_files, processed.columns, *id_bounds
        )
        if min_id is None:
            return
        pending = lookup.join(
            delivered.filter(F.col("file_id").between(min_id, max_id)), "left_semi"
        )
        valid_files = deliveries.screen(pending, f"{rejected_dir}/{batch_id}")
        records = deliveries.scan_typed(valid_files, screened=True).dropna(
            subset=["source_id"]
        )
        self.table.append(records.withColumn("in_papers", F.lit(False)), batch_id)
        # Mark files as processed last: if the run is interrupted, merging them again is safe.
        self.taken.append(new_files, batch_id)

    def compact_into(self, path: str) -> None:
        """Copy the catalog to a new directory, dropping superseded rows."""
        self.table.compact_into(f"{path}/papers", _FIRST_BATCH)
        self.taken.compact_into(f"{path}/files", _FIRST_BATCH)

    def read(self) -> DataFrame:
        """Return the catalog with each row's `file_id` and `outcome`: kept, updated or inserted."""
        outcome = (
            F.when(F.isnull("file_id"), "kept")
            .when(F.col("in_papers"), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(
            "source_id", *_FIELDS, "file_id", outcome.alias("outcome")
        )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rejected_dir: str | None = None,
) -> DataFrame:
    """Initialize `<output_dir>/catalog` if needed, merge new deliveries and return the catalog.

    Each run quarantines malformed files in its own subdirectory of `rejected_dir`, which defaults
    to `<output_dir>/rejected`.
    """
    catalog = PaperCatalog(spark, f"{output_dir}/catalog")
    catalog.start(read_table(spark, input_dir, "papers"))
    delivered = deliveries.filter_by_kind(
        deliveries.read_deliveries(spark, input_dir), "papers"
    )
    catalog.merge(delivered, rejected_dir or f"{output_dir}/rejected")
    return catalog.read()


def compact(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Compact the catalog that `run` wrote to `input_dir` into `output_dir` for later runs."""
    files.require_path_absent(spark, output_dir)
    PaperCatalog(spark, f"{input_dir}/catalog").compact_into(f"{output_dir}/catalog")
