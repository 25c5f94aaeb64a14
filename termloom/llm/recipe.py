"""Table helpers and settings shared by the named queries and the corpus pipeline."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.columns import held_out
from termloom.llm.mixing import MixPlan, assign_cyclic_weights
from termloom.llm.quality import CompressionClassifier
from termloom.llm.token_store import read_token_store, write_token_store
from termloom.llm.tokenization import tokenizer_path
from termloom.runtime.partitioning import repartition_if_small
from termloom.runtime.sizing import estimated_bytes, input_file_count
from termloom.runtime.workspace import scratch_path
from termloom.sources.tables import table_path

QUALITY_FOLDS = 5
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2
TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"

_MIN_REPARTITION_BYTES = 4 << 20


def settings() -> dict[str, object]:
    """Return the settings that affect pipeline output, including the tokenizer's content hash."""
    return {
        "quality_folds": QUALITY_FOLDS,
        "min_quality": MIN_QUALITY,
        "source_weights": SOURCE_WEIGHTS,
        "mix_volume": MIX_VOLUME,
        "max_copies": MAX_COPIES,
        "tokenizer": hashlib.sha256(
            Path(tokenizer_path(TOKENIZER)).read_bytes()
        ).hexdigest(),
    }


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table, repartitioning a single medium-sized file across the cores."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    may_repartition = (
        input_file_count(df) == 1 and estimated_bytes(df) > _MIN_REPARTITION_BYTES
    )
    return repartition_if_small(df) if may_repartition else df


def train_quality_classifier(
    documents: DataFrame, data_dir: str
) -> CompressionClassifier:
    """Train a classifier to predict `labels.quality`, excluding held-out documents."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    labels = labels.filter(~held_out(QUALITY_FOLDS))
    return CompressionClassifier.fit(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )


def build_mix_plan(documents: DataFrame) -> MixPlan:
    """Allocate 150% of the word count across sources, with at most two copies per document."""
    return MixPlan.fit(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_COPIES,
    )


def store_tokens(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store (temporary by default), then read back and summarize each document."""
    spark = documents.sparkSession
    path = path or scratch_path(spark, "tokens")
    write_token_store(documents, path, tokenizer_path(TOKENIZER))
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "code_bytes"
    )
