"""Preprocess paper text once so that downstream steps read terms instead of raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.term_reports import corpus_size
from termloom.operators.text import collect_tokens
from termloom.runtime import files
from termloom.runtime.workspace import write_and_read
from termloom.sources.datasets import PAPER_KEY, read_paper_terms


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write `(paper_no, year, terms)` to `terms` in a new output directory.

    Returns the corpus size per year, computed from the written table.
    """
    files.require_path_absent(spark, output_dir)
    keys = [*PAPER_KEY, "year"]
    prepared = collect_tokens(
        read_paper_terms(spark, input_dir, keys), keys, "term", "terms"
    )
    stored = write_and_read(prepared, f"{output_dir}/terms")
    return corpus_size(stored, "year").withColumnRenamed("n_documents", "n_papers")
