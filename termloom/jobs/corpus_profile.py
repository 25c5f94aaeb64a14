"""Compute null counts and data for three charts from delivered CSV files.

The output directory contains `rejected` (malformed files), `nulls` (null counts) and the CSV
directories `top_institutions`, `top_authors` and `papers_per_year`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import profiling
from termloom.operators.cleaning import clean_authors, clean_papers
from termloom.runtime import files
from termloom.runtime.concurrency import run_concurrently
from termloom.runtime.workspace import materialize, write_and_read
from termloom.sources import deliveries
from termloom.sources.csv import read_csv, scan_csv_inferred, write_report
from termloom.sources.fields import conform_to_schema

# Cleaning leaves these columns unchanged. A remaining null in any other column is an error.
_NULLABLE_COLUMNS = ("papers.source_id", "papers.year", "papers.title")
_TEXT_COLUMNS = ("title", "abstract", "full_text")


def _load(scanned: DataFrame, schema: str) -> DataFrame:
    """Materialize records with long text values blanked, as only their null counts are needed."""
    records = conform_to_schema(scanned, schema)
    blanked = {
        name: F.when(F.isnotnull(name), "")
        for name in records.columns
        if name in _TEXT_COLUMNS
    }
    return materialize(records.withColumns(blanked))


def _build_section(
    df: DataFrame, section: str, name: Column, count_col: str, detail: str | None = None
) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        name.cast("string").alias("name"),
        (F.col(detail) if detail else F.lit("")).alias("detail"),
        F.col(count_col).alias("n"),
    )


def _build_null_section(section: str, **tables: DataFrame) -> DataFrame:
    sections = []
    for kind, df in tables.items():
        name = F.concat(F.lit(f"{kind}."), "column_name")
        sections.append(
            _build_section(profiling.null_counts(df), section, name, "n_null")
        )
    return reduce(DataFrame.union, sections)


def _write_null_counts(null_counts: DataFrame, output_dir: str) -> DataFrame:
    written = write_and_read(null_counts, f"{output_dir}/nulls")
    is_required = (F.col("section") == "nulls_after") & ~F.col("name").isin(
        *_NULLABLE_COLUMNS
    )
    if violation := written.filter(is_required & (F.col("n") > 0)).first():
        raise ValueError(
            f"{violation.name} still holds {violation.n} nulls after cleaning"
        )
    return written


def _write_chart(
    df: DataFrame,
    output_dir: str,
    section: str,
    name_col: str,
    detail: str | None = None,
) -> DataFrame:
    path = f"{output_dir}/{section}"
    write_report(df, path, order=df.columns[:1])
    written = read_csv(df.sparkSession, path, df.schema.toDDL(), header=True)
    return _build_section(written, section, F.col(name_col), "num_papers", detail)


def write_profile(
    spark: SparkSession, scan: Callable[[str], DataFrame], output_dir: str
) -> DataFrame:
    """Profile the records that `scan` returns for `papers` and `authors`."""
    raw_papers, raw_authors = run_concurrently(
        spark,
        lambda: _load(scan("papers"), deliveries.PAPER_SCHEMA),
        lambda: _load(scan("authors"), deliveries.AUTHOR_SCHEMA),
    )
    papers = clean_papers(raw_papers)
    authors = clean_authors(raw_authors)
    nulls_before = _build_null_section(
        "nulls_before", papers=raw_papers, authors=raw_authors
    )
    nulls_after = _build_null_section("nulls_after", papers=papers, authors=authors)
    institutions = profiling.top_institutions(authors)
    top_authors = profiling.top_authors(authors)
    yearly_counts = profiling.papers_per_year(papers)
    sections = run_concurrently(
        spark,
        lambda: _write_null_counts(nulls_before.union(nulls_after), output_dir),
        lambda: _write_chart(
            institutions, output_dir, "top_institutions", "institution"
        ),
        lambda: _write_chart(
            top_authors, output_dir, "top_authors", "author", detail="institution"
        ),
        lambda: _write_chart(yearly_counts, output_dir, "papers_per_year", "year"),
    )
    return reduce(DataFrame.union, sections)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rejected_dir: str | None = None,
) -> DataFrame:
    """Write the profile to a new directory and return metrics as `(section, name, detail, n)`."""
    files.require_path_absent(spark, output_dir)
    delivered = deliveries.read_deliveries(spark, input_dir)
    valid_files = deliveries.screen(delivered, rejected_dir or f"{output_dir}/rejected")

    def scan(kind: str) -> DataFrame:
        matching_files = deliveries.filter_by_kind(valid_files, kind)
        return deliveries.scan_inferred(matching_files, fractions=False, screened=True)

    return write_profile(spark, scan, output_dir)


def run_strict(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Like `run`, for `papers*.csv` and `authors*.csv` of any size. Fails on malformed quoting."""
    files.require_path_absent(spark, output_dir)

    def scan(kind: str) -> DataFrame:
        return scan_csv_inferred(spark, f"{input_dir}/{kind}*.csv", fractions=False)

    return write_profile(spark, scan, output_dir)
