"""Queries that read or write CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import catalog, corpus_profile, file_audit
from termloom.runtime.workspace import report_path, scratch_path
from termloom.sources import csv, deliveries
from termloom.sources.fields import conform_to_schema
from termloom.sources.tables import read_table


def _read_valid_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Return the valid files of the given kind, reporting and quarantining malformed ones."""
    files = deliveries.filter_by_kind(deliveries.read_deliveries(spark, data_dir), kind)
    return deliveries.screen(files, report_path(spark, "rejected"))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the paper files with an explicit schema, rejecting files with malformed quoting."""
    records = deliveries.scan_typed(
        _read_valid_files(spark, data_dir, "papers"), screened=True
    )
    return records.drop("delivered_at", "record_no")


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the author files using their headers, schema inference and missing-value markers."""
    valid_files = _read_valid_files(spark, data_dir, "authors")
    records = deliveries.scan_inferred(valid_files, fractions=False, screened=True)
    return conform_to_schema(records, f"file_id bigint, {deliveries.AUTHOR_SCHEMA}")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file before loading and quarantine malformed ones."""
    return file_audit.run(spark, data_dir, report_path(spark, "audit"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write year, title and abstract as headerless CSV and read the output back."""
    records = read_table(spark, data_dir, "papers").select("year", "title", "abstract")
    path = scratch_path(spark, "papers-csv")
    csv.write_csv(records, path)
    return csv.read_csv(spark, path, records.schema.toDDL())


def paper_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected papers from the deliveries into a catalog with one row per ID."""
    rejected_dir = report_path(spark, "rejected")
    return catalog.run(spark, data_dir, scratch_path(spark, "catalog"), rejected_dir)


def corpus_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, profile and clean the delivered files, then count by institution, author and year."""
    rejected_dir = report_path(spark, "rejected")
    return corpus_profile.run(
        spark, data_dir, scratch_path(spark, "profile"), rejected_dir
    )
