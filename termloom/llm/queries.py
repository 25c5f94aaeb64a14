"""Named queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import recipe
from termloom.llm.columns import held_out
from termloom.llm.decontamination import find_contamination, count_contaminated_words
from termloom.llm.embedding_duplicates import embedding_components
from termloom.llm.language_model import LanguageModel
from termloom.llm.line_duplicates import LineDuplicates
from termloom.llm.near_duplicates import NearDuplicates
from termloom.llm.recipe import read_corpus_table
from termloom.llm.repeated_substrings import RepeatedSubstrings, remove_byte_spans
from termloom.llm.sharding import document_bytes, read_manifest, write_shards
from termloom.llm.source_divergence import SourceDivergence
from termloom.llm.staging import staged
from termloom.llm.token_alignment import LinkCounts, align_tokens
from termloom.llm.tokenization import tokenizer_path
from termloom.operators.lookup import Lookup
from termloom.runtime.workspace import scratch_path

_LANGUAGE_MODEL_FOLDS = 10
_SHARD_BYTES = 16 << 20


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(_LANGUAGE_MODEL_FOLDS)
    model, scores = LanguageModel.fit_and_score(documents, ~is_held_out)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return NearDuplicates.find(
        read_corpus_table(spark, data_dir, "documents")
    ).components()


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line."""
    duplicates = LineDuplicates.find(read_corpus_table(spark, data_dir, "documents"))
    return duplicates.report().select(
        "row.doc_id", "n_lines", "n_removed", "n_near", F.col("cleaned").alias("text")
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using compression dictionaries of high- and low-quality text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    classifier = recipe.train_quality_classifier(documents, data_dir)
    return documents.select(
        "doc_id",
        held_out(recipe.QUALITY_FOLDS).alias("held_out"),
        classifier.score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= recipe.MIN_QUALITY).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "row.doc_id",
        "n_words",
        count_contaminated_words().alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return (
        recipe.build_mix_plan(documents)
        .allocate(documents)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select("row.doc_id", "size", "source_size", "target", "taken", "copies")
    )


def huffman_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read back and summarize each one."""
    return recipe.store_tokens(read_corpus_table(spark, data_dir, "documents"))


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 16 MiB and return their shard assignments."""
    path = scratch_path(spark, "shards")
    stored_docs = write_shards(
        read_corpus_table(spark, data_dir, "documents"), path, _SHARD_BYTES
    )
    manifest = Lookup.of(read_manifest(spark, path), "shard")
    return manifest.join(
        stored_docs.select("doc_id", "shard", document_bytes())
    ).select("doc_id", "n_bytes", "shard", "depth", "shard_documents", "shard_bytes")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's divergence from others in its language, and its overrepresented terms."""
    model = SourceDivergence.fit(read_corpus_table(spark, data_dir, "documents"))
    pairs = (
        model.pairs()
        .withColumnRenamed("other", "item")
        .withColumn("part", F.lit("pair"))
    )
    rankings = pairs.union(model.distinctive_terms().withColumn("part", F.lit("term")))
    return rankings.select("lang", "source", "part", "item", "value", "rank")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    repeats = RepeatedSubstrings.find(read_corpus_table(spark, data_dir, "documents"))
    text = F.col("row.text")
    spans = F.col("spans")
    zero = F.lit(0).cast("bigint")
    return repeats.report().select(
        "row.doc_id",
        F.coalesce(F.octet_length(text), zero).alias("n_bytes"),
        F.aggregate(spans, zero, lambda acc, span: acc + span.end - span.start).alias(
            "n_removed"
        ),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2(remove_byte_spans(text, spans), 256).alias("kept_sha256"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    tokenizer_paths = map(tokenizer_path, (recipe.TOKENIZER, recipe.SECOND_TOKENIZER))
    aligned = align_tokens(
        read_corpus_table(spark, data_dir, "documents"), *tokenizer_paths
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = staged(
        aligned.withColumn("groups_sha256", digest).drop("groups", "overlaps")
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return (
        LinkCounts.of(aligned)
        .score(aligned)
        .select("doc_id", *count_cols, "groups_sha256")
    )
