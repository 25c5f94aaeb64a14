"""Null handling for paper and author records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholders for missing values: names, the abstract in reports and the abstract in text jobs.
UNKNOWN_NAMES = {"first_name": "unknown_first", "last_name": "unknown_last"}
EMPTY_ABSTRACT = "empty abstract"
NO_ABSTRACT = "-"


def has_values(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return reduce(and_, (F.isnotnull(f"`{name}`") for name in columns))


def has_body() -> Column:
    """Return a predicate that is true when `full_text` is non-null, even if it is empty."""
    return has_values(["full_text"])


def papers_with_body(papers: DataFrame) -> DataFrame:
    return papers.filter(has_body())


def fill_abstracts(papers: DataFrame, abstract: str = EMPTY_ABSTRACT) -> DataFrame:
    return papers.fillna({"abstract": abstract})


def clean_papers(papers: DataFrame, abstract: str = EMPTY_ABSTRACT) -> DataFrame:
    """Drop papers with a null `full_text` and fill null abstracts with a placeholder."""
    return fill_abstracts(papers_with_body(papers), abstract)


def fill_author_names(authors: DataFrame) -> DataFrame:
    return authors.fillna(UNKNOWN_NAMES)


def complete_authorships(authors: DataFrame) -> DataFrame:
    """Fill null names, then drop rows that still contain a null."""
    return fill_author_names(authors).filter(has_values(authors.columns))


def with_full_name(authors: DataFrame) -> DataFrame:
    """Add `full_name`, which is null if the first or last name is null."""
    return authors.withColumn(
        "full_name", F.concat("first_name", F.lit(" "), "last_name")
    )


def clean_authors(authors: DataFrame) -> DataFrame:
    """Fill null names, drop rows with remaining nulls and add `full_name`."""
    return with_full_name(complete_authorships(authors))
