"""Mix sources to target weights using Pareto order sampling.

Each source's target is first filled with full copies of the source. For the remainder, each
document gets an inclusion probability that grows with its size, and is always selected if that
reaches 1. The others are ranked by random odds divided by inclusion odds, and selected in rank
order until the sample reaches its word budget. The plan stores only a rank threshold per source,
so applying it does not shuffle text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termloom.functions.barriers import prevent_inlining
from termloom.llm.columns import row_struct
from termloom.llm.staging import build_lookup, staged
from termloom.operators.lookup import Lookup

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Ranks are log odds. A fine bin holds at most 1/8,192 of a source's documents, on average.
_BINS_PER_UNIT = (8, 2048)
_ALWAYS_SAMPLED_RANK = -1000.0


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b")).alias("source_key")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return documents.select("source").distinct().withColumn("weight", weight)


def _add_sampling_columns(documents: DataFrame, seed: int) -> DataFrame:
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    return documents.select(
        row_struct(),
        _source_key(),
        ((random_bits + 0.5) / 2.0**52).alias("uniform"),
        prevent_inlining(word_count).alias("size"),
    )


def _water_filling_level(
    total: Column, cap: Column, slope: Column, saturation_window: WindowSpec
) -> Column:
    """Return a candidate level per row; the maximum x solves `sum(min(cap, x * slope)) = total`.

    Each candidate assumes that exactly the preceding rows have reached their caps.
    """
    preceding_frame = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_total, capped_slope = (
        F.coalesce(F.sum(x).over(preceding_frame), F.lit(0)) for x in (cap, slope)
    )
    return F.try_divide(
        total - capped_total,
        F.greatest(F.sum(slope).over(full_frame) - capped_slope, slope),
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, split into full copies and a remainder in words."""
    weights = weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    weight = F.greatest("weight", F.lit(0.0))
    size = F.col("source_size")
    cap = size * max_copies
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source_key"
    )
    level = _water_filling_level(
        F.sum(size).over(global_window) * volume, cap, weight, saturation_window
    )
    uncapped_target = F.coalesce(
        F.max("level").over(global_window) * weight, F.lit(0.0)
    )
    return (
        sizes.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "source_key", "left")
        .withColumn("level", F.when(weight > 0, level))
        .withColumn("target", F.least(cap, uncapped_target))
        .withColumn("whole", F.floor(F.col("target") / F.greatest(size, F.lit(1))))
        .withColumn("remainder", F.col("target") - F.col("whole") * size)
        .drop("weight", "level")
    )


def _add_sampling_rates(
    sizes: DataFrame, targets: Lookup, exponent: float
) -> DataFrame:
    """Add `scale` so that sampling at `scale * size ** exponent` gives the remainder on average."""
    size_desc_window = Window.partitionBy("source_key").orderBy(F.desc("size"))
    words = F.col("words")
    scale = _water_filling_level(
        F.col("remainder"), words, words * F.pow("size", exponent), size_desc_window
    )
    scaled = targets.join(sizes, "inner").withColumn("scale", F.when(words > 0, scale))
    return scaled.groupBy(*targets.table.columns).agg(F.max("scale").alias("scale"))


def _sampling_rank(exponent: float) -> Column:
    """Return log(random odds / inclusion odds), or null if the document cannot be sampled."""
    inclusion_prob = F.col("scale") * F.pow("size", exponent)
    uniform = F.col("uniform")
    odds_ratio = uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob
    return (
        F.when(F.col("size") == 0, None)
        .when(inclusion_prob >= 1, _ALWAYS_SAMPLED_RANK)
        .when(inclusion_prob > 0, F.log(odds_ratio))
    )


def _find_rank_thresholds(ranked: DataFrame) -> DataFrame:
    """Find the rank threshold per source whose sampled word count is closest to the remainder.

    A coarse and then a fine histogram locate the threshold's bin, so only that bin is sorted.
    Duplicate rows share a rank; `n_at_limit` is the number of rows to select at the threshold.
    """

    def sum_preceding_words(order_col: str) -> Column:
        return (
            F.sum("words").over(Window.partitionBy("source_key").orderBy(order_col))
            - words
        )

    words = F.col("words")
    word_budget = F.col("wanted")
    candidates = ranked.filter(F.col("rank").isNotNull()).withColumnRenamed(
        "remainder", "wanted"
    )
    for bins_per_unit in _BINS_PER_UNIT:
        binned = candidates.withColumn("bin", F.floor(F.col("rank") * bins_per_unit))
        threshold_bins = (
            binned.groupBy("source_key", "wanted", "bin")
            .agg(F.sum("size").alias("words"))
            .withColumn("wanted", word_budget - sum_preceding_words("bin"))
            .filter((word_budget > 0) & (word_budget <= words))
            .drop("words")
        )
        candidates = build_lookup(threshold_bins, "source_key", "bin").join(
            binned.drop("wanted"), "inner"
        )
    bin_upper_bound = (F.col("bin") + 1) / _BINS_PER_UNIT[-1]
    size, n_rows = F.col("size"), F.col("n_rows")
    n_needed = F.greatest(
        F.floor((word_budget - sum_preceding_words("rank")) / size + 0.5), F.lit(0)
    )
    rank_threshold, bin_end_threshold = (
        F.struct(limit.alias("rank_limit"), n.alias("n_at_limit"))
        for limit, n in ((F.col("rank"), n_needed), (bin_upper_bound, F.lit(0)))
    )
    return (
        candidates.groupBy("source_key", "bin", "wanted", "rank")
        .agg(
            F.sum(size).alias("words"),
            F.avg(size).alias("size"),
            F.count("*").alias("n_rows"),
        )
        .withColumn(
            "end",
            F.when(n_needed < n_rows, rank_threshold).otherwise(bin_end_threshold),
        )
        .groupBy("source_key")
        .agg(F.min("end").alias("end"))
        .select("source_key", "end.*")
    )


def _add_source_row_numbers(df: DataFrame) -> DataFrame:
    """Add a 1-based row `number` per source without shuffling a whole source into one task."""
    # Ids are consecutive within a partition, and their upper bits hold the partition id.
    df = staged(df.withColumn("id", F.monotonically_increasing_id()))
    df = df.withColumn("part", F.shiftright("id", 33))
    keys = ["source_key", "part"]
    offset = F.sum("count").over(
        Window.partitionBy("source_key").orderBy("part")
    ) - F.col("count")
    partition_offsets = df.groupBy(keys).count().select(*keys, offset.alias("before"))
    local_row_number = F.row_number().over(Window.partitionBy(keys).orderBy("id"))
    return df.join(partition_offsets, keys).withColumn(
        "number", F.col("before") + local_row_number
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with each source's size, target, number of full copies and rank threshold."""

    sources: Lookup
    size_exponent: float
    seed: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        weights: DataFrame,
        volume: float = 1.0,
        max_copies: int = 2,
        size_exponent: float = 1.0,
        seed: int = 0,
    ) -> MixPlan:
        """Plan a mix of `documents` (doc_id, text, source) using `weights` (source, weight).

        The total budget is `volume` times the corpus word count. Each source is capped at
        `max_copies` times its own word count, and any excess is redistributed by weight. Each
        source ends up within half a document of its target. Inclusion probabilities are
        proportional to `size ** size_exponent`: 1 prevents a few long documents from dominating
        the total, and 0 preserves a source's length distribution.

        Null is treated as a regular source. Sources without a positive weight are excluded, and
        one listed twice uses its larger weight. Null and blank texts have size 0 and appear only
        in full copies. Duplicates on (source, doc_id, text) share a rank, so only some of those at
        the threshold may be selected. The number sampled depends only on the seed and the data,
        not on row order or partitioning. Other columns are preserved; empty input gives an empty mix.
        """
        doc_stats = staged(_add_sampling_columns(documents, seed).drop("row"))
        sizes = staged(
            doc_stats.groupBy("source_key", "size").agg(F.sum("size").alias("words"))
        )
        targets = build_lookup(
            _compute_source_targets(sizes, weights, volume, max_copies), "source_key"
        )
        rates = build_lookup(
            _add_sampling_rates(sizes, targets, size_exponent), "source_key"
        )
        thresholds = _find_rank_thresholds(
            rates.join(doc_stats).withColumn("rank", _sampling_rank(size_exponent))
        )
        sources = rates.table.join(thresholds, "source_key", "left")
        return cls(build_lookup(sources, "source_key"), size_exponent, seed)

    def allocate(self, documents: DataFrame) -> DataFrame:
        """Return each document as a `row` struct, with size, source_size, target and `copies`."""
        ranked = self.sources.join(_add_sampling_columns(documents, self.seed))
        rank = _sampling_rank(self.size_exponent)
        threshold = F.col("rank_limit")

        def add_copy_counts(df: DataFrame, is_sampled: Column) -> DataFrame:
            copies = F.coalesce("whole", F.lit(0)) + F.when(is_sampled, 1).otherwise(0)
            copies = copies.cast("int").alias("copies")
            return df.select("row", "size", "source_size", "target", copies)

        needs_tie_break = F.col("n_at_limit") > 0
        if self.sources.table.filter(needs_tie_break).isEmpty():
            return add_copy_counts(ranked, rank < threshold)
        is_tied = ((rank == threshold) & needs_tie_break).eqNullSafe(True)
        tied_rows = _add_source_row_numbers(ranked.filter(is_tied))
        untied_rows = add_copy_counts(ranked.filter(~is_tied), rank < threshold)
        return untied_rows.union(
            add_copy_counts(tied_rows, F.col("number") <= F.col("n_at_limit"))
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each row repeated by its allocated number of copies."""
        repeated = F.explode(F.array_repeat("row", "copies")).alias("row")
        return self.allocate(documents).select(repeated).select("row.*")
