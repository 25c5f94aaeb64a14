"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
regardless of their names. Every stage reads the full text and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from termloom.llm import recipe
from termloom.llm.decontamination import drop_contaminated, find_contamination
from termloom.llm.near_duplicates import NearDuplicates
from termloom.runtime.restarts import (
    register_run_metadata,
    fingerprint_input,
    write_once,
)
from termloom.runtime.session import build_session
from termloom.runtime.workspace import scratch_path, scratch_scope
from termloom.sources.tables import table_path

INPUTS = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier trained on `labels`.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is
    scored as empty text. If either class has fewer than two labels, the fraction of good labels
    determines the result for all documents.
    """
    return recipe.train_quality_classifier(docs, sf_dir).keep(docs, recipe.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one per group of exact and near duplicates.

    The document with the smallest id is kept, with null ids sorted last. Identical rows are reduced
    to one. Null and blank texts are never treated as duplicates and are all kept.
    """
    return NearDuplicates.find(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`.

    Matching uses only each row's text, not its id. Null and empty texts are kept.
    """
    benchmark = recipe.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(find_contamination(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null is treated as a separate source, and duplicate rows are counted individually. Null and
    blank texts are emitted once per full copy of their source.
    """
    return recipe.build_mix_plan(docs).apply(docs)


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the Huffman-coded token store and return a listing of its documents.

    All rows, including duplicates, are stored in id order with nulls last. Null or empty text is
    encoded as just the end-of-document id.
    """
    return recipe.store_tokens(docs, path)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage writes `<name>/<attempt>/rows` under `output_dir` (a temporary directory by default),
    and the last also writes a sibling `store`. Stages completed by an earlier run are reused.
    Raises `ValueError` if that run used different input files or settings.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    inputs = {
        name: fingerprint_input(spark, table_path(sf_dir, name)) for name in INPUTS
    }
    register_run_metadata(
        spark, output_dir, "settings", {"stages": [*dict(STAGES)], **recipe.settings()}
    )
    register_run_metadata(spark, output_dir, "inputs", inputs)
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:

        def write_stage(attempt_dir: str) -> None:
            extra_args = [f"{attempt_dir}/store"] if stage is store_token_ids else []
            with scratch_scope():
                stage(spark, docs, sf_dir, *extra_args).write.parquet(
                    f"{attempt_dir}/rows"
                )

        committed_dir = write_once(spark, f"{output_dir}/{name}", write_stage)
        docs = spark.read.parquet(f"{committed_dir}/rows")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="a folder with documents, labels and benchmark")
    parser.add_argument("output", help="the pipeline's own folder")
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
