"""Model-agnostic reports on topics and their assigned documents."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.arrays import array_sum, elementwise_sum
from termloom.functions.barriers import prevent_inlining
from termloom.operators.lookup import Lookup
from termloom.operators.ranking import rounded_sort_key, top_rows_per_group
from termloom.runtime.partitioning import single_row_df
from termloom.runtime.workspace import materialize

_MAX_COHERENCE_TERMS = 62


def topic_terms(model_table: DataFrame, first_topic: int = 1) -> DataFrame:
    """Explode a saved model into `(topic, term_index, term, weight)` rows."""
    exploded = model_table.select(
        "term_index", "term", F.posexplode("weights").alias("i", "weight")
    )
    return exploded.select(
        (F.col("i") + first_topic).alias("topic"), "term_index", "term", "weight"
    )


def top_terms_by_weight(terms: DataFrame, n: int) -> DataFrame:
    """Return each topic's top `n` terms by weight, breaking ties by lowest `term_index`."""
    return top_rows_per_group(
        terms.drop("rank"), ["topic"], [F.desc("weight"), "term_index"], n
    )


def top_words(terms: DataFrame, n: int = 20, exclude: Iterable[str] = ()) -> DataFrame:
    """Return each topic's top `n` words, skipping single characters and exact `exclude` matches."""
    return top_terms_by_weight(
        terms.filter((F.length("term") != 1) & ~F.col("term").isin(*exclude)), n
    )


def _collect_by_rank(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("rank", column)))[column]


def describe_topics(ranked_terms: DataFrame) -> DataFrame:
    """Aggregate the output of `top_terms_by_weight` into `(topic, term_indices, term_weights)`."""
    return ranked_terms.groupBy("topic").agg(
        _collect_by_rank("term_index").alias("term_indices"),
        _collect_by_rank("weight").alias("term_weights"),
    )


def resolve_terms(topic_descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode the output of `describe_topics` and look up each term in the vocabulary."""
    pairs = F.posexplode(F.arrays_zip("term_indices", "term_weights")).alias(
        "i", "pair"
    )
    exploded = topic_descriptions.select("topic", pairs).select(
        "topic",
        (F.col("i") + 1).alias("rank"),
        F.col("pair.term_indices").alias("term_index"),
        F.col("pair.term_weights").alias("weight"),
    )
    resolved = exploded.join(vocabulary.select("term_index", "term"), "term_index")
    return resolved.select("topic", "rank", "term_index", "term", "weight")


def coherence(
    ranked_terms: DataFrame,
    topic_keys: Sequence[str],
    bags: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return `(topic_keys, top_terms, coherence)` using UMass coherence (Mimno et al., 2011).

    The top terms present in a document are encoded as one bitmask per topic. Masks are counted
    before being exploded into term pairs, which avoids exploding the corpus. A rank above 62
    raises an error.
    """
    rank_error = F.raise_error(
        f"coherence takes at most {_MAX_COHERENCE_TERMS} terms per topic"
    )
    rank = F.when(F.col("rank") > _MAX_COHERENCE_TERMS, rank_error).otherwise(
        F.col("rank")
    )
    top_terms = materialize(
        ranked_terms.select(*topic_keys, rank.alias("rank"), "term")
    )
    topics = top_terms.groupBy(*topic_keys).agg(
        _collect_by_rank("term").alias("top_terms")
    )
    matched_terms = Lookup.of(top_terms, "term").join(
        bags.select(*keys, F.inline("bag")), "inner"
    )
    mask_counts = (
        matched_terms.groupBy(*keys, *topic_keys)
        .agg(F.bit_or(F.expr("shiftleft(1L, rank)")).alias("mask"))
        .groupBy(*topic_keys, "mask")
        .agg(F.count("*").alias("n"))
    )
    max_rank = F.size("top_terms")
    pairs = (
        mask_counts.join(topics, list(topic_keys))
        .withColumn("earlier", F.explode(F.sequence(F.lit(1), max_rank)))
        .filter((F.getbit("mask", "earlier") == 1) & (F.col("earlier") < max_rank))
        .withColumn("later", F.explode(F.sequence(F.col("earlier") + 1, max_rank)))
    )
    cooccurrence_count = F.sum(F.col("n") * F.getbit("mask", "later"))
    scores = (
        pairs.groupBy(*topic_keys, "earlier", "later")
        .agg(F.log((cooccurrence_count + 1) / F.sum("n")).alias("score"))
        .groupBy(*topic_keys)
        .agg(F.sum("score").alias("coherence"))
    )
    return topics.join(scores, list(topic_keys), "left").fillna({"coherence": 0.0})


def topic_separation(documents: DataFrame) -> DataFrame:
    """Compute the exact mean cosine similarity of documents within and across topics.

    Takes `(topic, indices, tfidf)` and returns `(topic, n_documents, cosine_within, cosine_across)`.
    A mean is null when it has no document pairs. The sum of pairwise cosines is the dot product of
    two sums of unit vectors, so no self-join is needed. Documents without a topic are excluded.
    """
    l2_norm = F.sqrt(array_sum(F.transform("tfidf", lambda weight: weight * weight)))
    # Append a sentinel index, -1, whose normalized weight is 1, so its sum is the document count.
    entries = F.arrays_zip(
        F.array_append("indices", -1), F.array_append("tfidf", F.col("length"))
    )
    vector_sums = (
        documents.filter(F.col("topic").isNotNull())
        .withColumn("length", prevent_inlining(l2_norm))
        .select("topic", "length", F.inline(entries).alias("term_index", "weight"))
        .groupBy("term_index", "topic")
        .agg(F.sum(F.col("weight") / F.col("length")).alias("own"))
        .withColumn("all", F.sum("own").over(Window.partitionBy("term_index")))
    )
    topic_sum = F.when(F.col("term_index") >= 0, F.col("own"))
    n = F.col("n_documents")
    dot_products = vector_sums.groupBy("topic").agg(
        F.min_by("own", "term_index").cast("bigint").alias("n_documents"),
        F.sum(topic_sum * topic_sum).alias("within"),
        F.sum(topic_sum * (F.col("all") - topic_sum)).alias("across"),
    )
    n_other_documents = F.sum(n).over(Window.partitionBy()) - n
    return dot_products.select(
        "topic",
        "n_documents",
        F.try_divide(F.col("within") - n, n * (n - 1.0)).alias("cosine_within"),
        F.try_divide(F.col("across") / n, n_other_documents).alias("cosine_across"),
    )


def topic_shares(mixtures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `(keys, topic, share, dominant)` rows for documents with an assigned topic."""
    exploded = mixtures.filter(F.col("topic").isNotNull()).select(
        *keys, "topic", F.posexplode("mixture").alias("i", "share")
    )
    topic = F.col("i") + 1
    is_dominant = topic == F.col("topic")
    return exploded.select(
        *keys, topic.alias("topic"), "share", is_dominant.alias("dominant")
    )


def topics_per_group(mixtures: DataFrame, group_col: str) -> DataFrame:
    """Return `(group_col, topic, n_documents, mean_share)` for each group and topic.

    `n_documents` counts only the documents in which the topic is dominant.
    """
    return (
        topic_shares(mixtures, [group_col])
        .groupBy(group_col, "topic")
        .agg(
            F.count_if("dominant").alias("n_documents"),
            F.avg("share").alias("mean_share"),
        )
    )


def top_documents(mixtures: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return each topic's top `k` documents by share as `(topic, rank, key, share)`."""
    shares = topic_shares(mixtures, [key]).drop("dominant")
    return top_rows_per_group(
        shares, ["topic"], [rounded_sort_key("share", 6).desc(), key], k
    )


def owner_profiles(
    mixtures: DataFrame, owners: DataFrame, join_key: str, owner_col: str, n_topics: int
) -> DataFrame:
    """Return `(owner_col, topic, n_documents, mean_share)` for each owner and topic.

    `owners` must contain distinct `(join_key, owner_col)` pairs. Documents are pre-aggregated by
    `join_key` to avoid join fan-out.
    """
    mixture_sum = elementwise_sum("mixture", n_topics).alias("mixture")
    grouped = mixtures.filter(F.col("topic").isNotNull()).groupBy(join_key)
    profiles = (
        grouped.agg(F.count("*").alias("n_documents"), mixture_sum)
        .join(owners, join_key)
        .groupBy(owner_col)
        .agg(F.sum("n_documents").alias("n_documents"), mixture_sum)
    )
    exploded = profiles.select(
        owner_col, "n_documents", F.posexplode("mixture").alias("i", "total")
    )
    mean_share = (F.col("total") / F.col("n_documents")).alias("mean_share")
    return exploded.select(
        owner_col, (F.col("i") + 1).alias("topic"), "n_documents", mean_share
    )


def _expand_scopes(df: DataFrame, group_col: str, *value_cols: str) -> DataFrame:
    """Emit each row's `value_cols` under both its group's `scope` and the `all` scope.

    A placeholder row of nulls ensures that `all` is present even when the input is empty.
    """
    scopes = F.array_compact(F.array(F.lit("all"), F.col(group_col).cast("string")))
    placeholder = single_row_df(df.sparkSession).select(F.lit("all").alias("scope"))
    scoped = df.select(F.explode(scopes).alias("scope"), *value_cols)
    return scoped.unionByName(placeholder, allowMissingColumns=True)


def distinct_topics(
    mixtures: DataFrame, group_col: str, exact: bool = False
) -> DataFrame:
    """Return `(scope, n_documents, n_topics)` per group, always including an `all` total row."""
    n_topics = F.count_distinct("topic") if exact else F.approx_count_distinct("topic")
    return (
        _expand_scopes(mixtures.filter(F.col("topic").isNotNull()), group_col, "topic")
        .groupBy("scope")
        .agg(F.count("topic").alias("n_documents"), n_topics.alias("n_topics"))
    )


def perplexity(likelihoods: DataFrame, group_col: str) -> DataFrame:
    """Return `(scope, n_documents, perplexity)` per group and for `all`; lower is a better fit.

    Zero-weight documents are excluded. Perplexity is null if no documents remain.
    """
    mean_loss = -F.sum("log_likelihood") / F.sum("weight")
    return (
        _expand_scopes(
            likelihoods.filter(F.col("weight") > 0),
            group_col,
            "weight",
            "log_likelihood",
        )
        .groupBy("scope")
        .agg(
            F.count("weight").alias("n_documents"), F.exp(mean_loss).alias("perplexity")
        )
    )
