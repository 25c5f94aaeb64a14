"""Null counts, grouped counts and rankings that describe a collection of papers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.cleaning import papers_with_body
from termloom.operators.ranking import top_rows, top_rows_per_group
from termloom.runtime.workspace import materialize


def _column_profiles(struct_col: str, df: DataFrame, row_filter: Column) -> Column:
    """Count rows and nulls per column of `df`, read from `struct_col` where `row_filter` holds."""

    def profile_column(name: str, dtype: str) -> Column:
        value = F.col(struct_col)[name]
        is_missing = (
            value.isNull() | F.isnan(value)
            if dtype in ("float", "double")
            else value.isNull()
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            n_rows,
            F.count_if(row_filter & is_missing).alias("n_null"),
        )

    n_rows = F.count_if(row_filter).alias("n_rows")
    return F.array(*[profile_column(name, dtype) for name, dtype in df.dtypes])


def null_counts(df: DataFrame) -> DataFrame:
    """Return `(column_name, n_rows, n_null)` for every column in one pass. NaN counts as null."""
    profiles = _column_profiles("row", df, F.lit(True)).alias("profiles")
    return (
        df.select(F.struct("*").alias("row")).agg(profiles).select(F.inline("profiles"))
    )


def null_counts_by_stage(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], clean_filter: Column
) -> DataFrame:
    """Compute `null_counts` for each `stage`, raw and clean, in one pass.

    `transform` fills or adds columns and must preserve the rest. The clean stage covers the
    transformed rows that satisfy `clean_filter`.
    """
    cleaned = transform(df)
    combined = transform(df.select("*", F.struct("*").alias("_raw"))).select(
        "_raw", F.struct(*cleaned.columns).alias("clean"), clean_filter.alias("kept")
    )
    stage_profiles = combined.agg(
        _column_profiles("_raw", df, F.lit(True)).alias("raw"),
        _column_profiles("clean", cleaned, F.col("kept")).alias("clean"),
    )
    return stage_profiles.unpivot([], None, "stage", "profiles").select(
        "stage", F.inline("profiles")
    )


def count_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, distinct: bool = False
) -> DataFrame:
    """Count non-null values of `value_col` per key as `(keys, n)`, dropping rows with null keys."""
    count = F.count_distinct(value_col) if distinct else F.count(value_col)
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(count.alias("n"))


def top_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, distinct: bool = False
) -> DataFrame:
    """Return `(rank, keys, n)` for the k largest groups, breaking ties by ascending key."""
    return top_rows(
        count_by_key(df, keys, value_col, distinct), [F.desc("n"), *keys], k
    )


def papers_per_year(papers: DataFrame) -> DataFrame:
    """`(year, num_papers)`: the papers that have a body and an id."""
    counts = count_by_key(papers_with_body(papers), ["year"], "source_id")
    return counts.withColumnRenamed("n", "num_papers")


def top_institutions(clean_authors: DataFrame, k: int = 20) -> DataFrame:
    """Return the top k institutions by authorships. Only `distinct_papers` deduplicates papers."""
    counts = clean_authors.groupBy("institution").agg(
        F.count("*").alias("num_papers"),
        F.count_distinct("source_id").alias("distinct_papers"),
    )
    return top_rows(counts, [F.desc("num_papers"), "institution"], k)


def top_authors(clean_authors: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k authors by paper count, counted separately per institution."""
    ranked = top_groups(clean_authors, ["full_name", "institution"], "source_id", k)
    return ranked.withColumnsRenamed({"full_name": "author", "n": "num_papers"})


def affiliations(authors: DataFrame) -> DataFrame:
    """Return distinct `(source_id, institution)` pairs, so co-authors cause no join fan-out."""
    return authors.select("source_id", "institution").dropna().distinct()


def top_institutions_per_year(
    papers: DataFrame, authors: DataFrame, k: int = 5
) -> DataFrame:
    """Return each year's top k institutions by distinct papers, with their share of its total."""
    paper_years = materialize(
        papers_with_body(papers).select("year", "source_id").dropna().distinct()
    )
    counts = (
        paper_years.join(affiliations(authors), "source_id")
        .groupBy("year", "institution")
        .agg(F.count("*").alias("num_papers"))
    )
    ranked = top_rows_per_group(
        counts, ["year"], [F.desc("num_papers"), "institution"], k
    )
    totals = paper_years.groupBy("year").agg(F.count("*").alias("total"))
    share = F.col("num_papers") / F.col("total")
    return ranked.join(totals, "year").select(*ranked.columns, share.alias("share"))


def find_source_id_problems(papers: DataFrame, authors: DataFrame) -> DataFrame:
    """Find the ids that would drop or duplicate rows in a join of papers and authors."""
    # Compare versions by hash to avoid shuffling the papers' text.
    version_hash = F.sha2(
        F.to_json(F.struct("year", "title", "abstract", "full_text")), 256
    )
    paper_counts = (
        papers.dropna(subset=["source_id"])
        .groupBy("source_id")
        .agg(
            F.count("*").alias("n_paper_rows"),
            F.count_distinct(version_hash).alias("n_versions"),
        )
    )
    author_counts = count_by_key(authors, ["source_id"], "source_id")
    joined = paper_counts.join(
        author_counts.withColumnRenamed("n", "n_author_rows"), "source_id", "full"
    )
    problem = (
        F.when(F.col("n_paper_rows") == 0, "no_paper")
        .when(F.col("n_versions") > 1, "reused")
        .when(F.col("n_paper_rows") > 1, "repeated")
        .when(F.col("n_author_rows") == 0, "no_authors")
    )
    count_cols = ["n_paper_rows", "n_versions", "n_author_rows"]
    classified = joined.fillna(0, count_cols).select(
        "source_id", problem.alias("problem"), *count_cols
    )
    return classified.filter(F.col("problem").isNotNull())
