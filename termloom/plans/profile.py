"""Queries that clean and profile the paper and author tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import cleaning, profiling
from termloom.runtime import workspace
from termloom.sources.tables import read_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of papers and authors, before and after cleaning."""
    papers = read_table(spark, data_dir, "papers").drop("paper_no")
    authors = read_table(spark, data_dir, "authors")

    def fill_and_concat_names(df: DataFrame) -> DataFrame:
        return cleaning.with_full_name(cleaning.fill_author_names(df))

    rules = {
        "papers": (papers, cleaning.fill_abstracts, cleaning.has_body()),
        "authors": (
            authors,
            fill_and_concat_names,
            cleaning.has_values(authors.columns),
        ),
    }
    profiles = [
        profiling.null_counts_by_stage(*rule).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, rule in rules.items()
    ]
    return reduce(DataFrame.union, profiles)


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null author first and last names with placeholders."""
    return cleaning.fill_author_names(read_table(spark, data_dir, "authors"))


def drop_nulls_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop papers whose `full_text` is null."""
    return cleaning.papers_with_body(read_table(spark, data_dir, "papers"))


def drop_nulls_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing author names, then drop authorships that still contain a null."""
    return cleaning.complete_authorships(read_table(spark, data_dir, "authors"))


def concat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate raw first and last names; the full name is null if either part is null."""
    return cleaning.with_full_name(read_table(spark, data_dir, "authors"))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename paper metadata columns for display, without reading the paper text."""
    papers = read_table(spark, data_dir, "papers").select("source_id", "year", "title")
    return papers.withColumnsRenamed({"source_id": "paper_id", "year": "published_in"})


def clean_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop papers without a body and fill null abstracts with a placeholder."""
    return cleaning.clean_papers(read_table(spark, data_dir, "papers"))


def clean_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names, drop authorships that still contain a null, and add the full name."""
    return cleaning.clean_authors(read_table(spark, data_dir, "authors"))


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 cleaned papers as a sample for testing the text pipeline."""
    papers = cleaning.clean_papers(
        read_table(spark, data_dir, "papers"), cleaning.NO_ABSTRACT
    )
    return papers.orderBy("paper_no").limit(100)


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned papers in shared storage for reuse by downstream stages."""
    return workspace.materialize(clean_papers(spark, data_dir))


def papers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the papers with a body in each year."""
    return profiling.papers_per_year(read_table(spark, data_dir, "papers"))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authorships per institution."""
    authors = read_table(spark, data_dir, "authors")
    return profiling.count_by_key(authors, ["institution"], "source_id")


def top_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 institutions by authorship count, with their distinct paper counts."""
    return profiling.top_institutions(clean_authors(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (author, institution) pairs by authorship count."""
    return profiling.top_authors(clean_authors(spark, data_dir))


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 institutions by distinct papers, so co-authors do not inflate counts."""
    authors = clean_authors(spark, data_dir)
    return profiling.top_groups(
        authors, ["institution"], "source_id", 20, distinct=True
    )


def top_groups_multikey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (author, institution) pairs by distinct papers, ignoring duplicate rows."""
    authors = clean_authors(spark, data_dir)
    keys = ["full_name", "institution"]
    return profiling.top_groups(authors, keys, "source_id", 10, distinct=True)


def top_institutions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 institutions by paper count for each year."""
    papers, authors = (
        read_table(spark, data_dir, name) for name in ("papers", "authors")
    )
    return profiling.top_institutions_per_year(papers, authors)


def source_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys that would drop or duplicate rows when joining papers to authors."""
    papers, authors = (
        read_table(spark, data_dir, name) for name in ("papers", "authors")
    )
    return profiling.find_source_id_problems(papers, authors)
