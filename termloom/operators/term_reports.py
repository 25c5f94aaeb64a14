"""Corpus term reports for tuning the lexicon and summarising documents."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.barriers import prevent_inlining
from termloom.functions.stemming import stem
from termloom.functions.text import lower_case, tokenize
from termloom.operators.features import array_statistics
from termloom.operators.lookup import Lookup
from termloom.operators.ranking import rounded_sort_key, top_rows, top_rows_per_group
from termloom.runtime.partitioning import repartition_if_small


def stop_word_candidates(
    term_rows: DataFrame, keys: Sequence[str], k: int = 200
) -> DataFrame:
    """Return `(rank, word, n_documents, n)` for the top lower-cased terms by document frequency."""
    document_counts = (
        term_rows.groupBy(*keys, lower_case("term").alias("word"))
        .agg(F.count("term").alias("n"))
        .where(F.col("n") > 0)
    )
    word_stats = document_counts.groupBy("word").agg(
        F.count("*").alias("n_documents"), F.sum("n").alias("n")
    )
    return top_rows(word_stats, [F.desc("n_documents"), F.desc("n"), "word"], k)


def _normalize_nfkc(tokens: pd.Series) -> pd.Series:
    return tokens.str.normalize("NFKC")


def find_missed_lemmas(documents: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Return `(token, lemma, n, df)` for tokens that match the dictionary only once normalised.

    Tokens are NFKC-normalised, which expands ligatures, and lower-cased. Spark has no Unicode
    normalisation, so a pandas UDF applies it once per distinct token.
    """
    lemma_lookup = Lookup.of(lemmas.select("form", "lemma"), "form")
    token_stats = array_statistics(repartition_if_small(documents), tokenize("text"))
    unmatched = lemma_lookup.join(token_stats.withColumn("form", F.col("term"))).where(
        F.isnull("lemma")
    )
    normalized = lower_case(F.pandas_udf(_normalize_nfkc, "string")("term"))
    candidates = unmatched.select(
        "term", "n", "df", prevent_inlining(normalized).alias("form")
    )
    matched = lemma_lookup.join(candidates, "inner")
    return matched.select(F.col("term").alias("token"), "lemma", "n", "df")


def stem_groups(vocabulary: DataFrame) -> DataFrame:
    """Map each `(term, n)` of a capped vocabulary to the most frequent term with the same stem."""
    stem_window = Window.partitionBy("stem")
    return vocabulary.withColumn("stem", stem("term")).select(
        "stem",
        "term",
        "n",
        F.min(F.struct(-F.col("n"), "term"))
        .over(stem_window)["term"]
        .alias("head_term"),
        F.count("*").over(stem_window).alias("group_size"),
        F.sum("n").over(stem_window).alias("group_n"),
    )


def merge_stems(term_rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each `term` with its stem group's `head_term`, so models count variants as one."""
    head_term_lookup = Lookup.of(groups.select("term", "head_term"), "term")
    merged = head_term_lookup.join(term_rows).withColumn(
        "term", F.coalesce("head_term", "term")
    )
    return merged.select(term_rows.columns)


def keywords(weights: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """Return `(keys, rank, term, tfidf)` for each document's top `k` terms by TF-IDF.

    Terms shorter than two letters are excluded.
    """
    candidates = weights.where(F.length("term") > 1).select(*keys, "term", "tfidf")
    return top_rows_per_group(
        candidates, keys, [rounded_sort_key("tfidf").desc(), "term"], k
    )


def word_cloud(counts: DataFrame, group_col: str, k: int = 100) -> DataFrame:
    """Return each group's `k` most frequent terms and their `share` of the group's total count.

    Terms shorter than two letters are excluded from both the ranking and the total.
    """
    words = counts.where(F.length("term") > 1)
    top_terms = top_rows_per_group(words, [group_col], [F.desc("n"), "term"], k)
    totals = words.groupBy(group_col).agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    return top_terms.join(totals, group_col).select(
        *top_terms.columns, share.alias("share")
    )


def vocabulary_coverage(
    counts: DataFrame, vocabulary: DataFrame, group_col: str
) -> DataFrame:
    """Return each group's in-vocabulary share of occurrences and top out-of-vocabulary term."""
    vocabulary_lookup = Lookup.of(
        vocabulary.select("term", F.lit(True).alias("known")), "term"
    )
    is_unknown = F.isnull("known") & F.col("term").isNotNull()
    totals = (
        vocabulary_lookup.join(counts)
        .groupBy(group_col)
        .agg(
            F.sum("n").alias("n_terms"),
            F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known"),
            F.min(F.when(is_unknown, F.struct(-F.col("n"), "term")))["term"].alias(
                "top_unknown"
            ),
        )
    )
    coverage = F.try_divide("n_known", "n_terms").alias("coverage")
    return totals.select(group_col, "n_terms", "n_known", coverage, "top_unknown")


def corpus_size(prepared: DataFrame, group_col: str) -> DataFrame:
    """Count the prepared documents, empty documents, terms and distinct terms in each group."""
    exploded = prepared.select(
        group_col, F.posexplode_outer("terms").alias("pos", "term")
    )
    return exploded.groupBy(group_col).agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_documents"),
        F.count_if(F.isnull("pos")).alias("n_empty"),
        F.count("term").alias("n_terms"),
        F.count_distinct("term").alias("n_distinct_terms"),
    )
