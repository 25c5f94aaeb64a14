"""Validate delivered CSV files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.runtime import files
from termloom.runtime.concurrency import run_concurrently
from termloom.runtime.workspace import write_and_read
from termloom.sources import deliveries


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write `audit` (one row per file) and `quarantine` (malformed files) to a new directory."""
    files.require_path_absent(spark, output_dir)
    delivered = deliveries.read_deliveries(spark, input_dir)
    audit, _ = run_concurrently(
        spark,
        lambda: write_and_read(deliveries.audit(delivered), f"{output_dir}/audit"),
        lambda: deliveries.quarantine_malformed_files(
            delivered, f"{output_dir}/quarantine"
        ),
    )
    return audit
