"""Approximate corpus statistics. Each task shuffles a fixed-size sketch for any input size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.barriers import prevent_inlining

# 2^15 registers give a standard error of about 0.6%.
_HLL_PRECISION = 15
# A rank error of at most 0.05%.
_QUANTILE_ACCURACY = 2000


def frequent_terms(occurrences: DataFrame, support: float = 0.001) -> DataFrame:
    """Return `(term, estimate, total)` for every term with at least `support` of all occurrences.

    No term with under half that share is reported. A frequent-items sketch with m counters has
    an error of at most 3.5/m of the total; here that is under a quarter of `support`.
    """
    n_counters = math.ceil(16 / support)
    sketch = F.expr(f"approx_top_k(term, {math.ceil(2 / support)}, {n_counters})")
    terms = occurrences.select(prevent_inlining("term").alias("term")).dropna()
    summary = terms.agg(sketch.alias("items"), F.count("*").alias("total"))
    estimates = summary.select(F.inline("items").alias("term", "estimate"), "total")
    return estimates.filter(F.col("estimate") >= 0.75 * support * F.col("total"))


def vocabulary_growth(occurrences: DataFrame, period_col: str) -> DataFrame:
    """Return term counts per period, with approximate per-period and cumulative distinct counts."""
    sketches = occurrences.groupBy(period_col).agg(
        F.count("term").alias("n_terms"),
        F.hll_sketch_agg("term", _HLL_PRECISION).alias("sketch"),
    )
    # The unpartitioned window processes only one sketch per period, not the individual terms.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(period_col))
    return sketches.select(
        period_col,
        "n_terms",
        F.hll_sketch_estimate("sketch").alias(f"distinct_in_{period_col}"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def quantiles(
    df: DataFrame, group_col: str, value: Column, percents: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles as `(group_col, pct, n, value)`, without interpolation."""
    percentiles = F.percentile_approx(
        value, [pct / 100 for pct in percents], _QUANTILE_ACCURACY
    )
    summary = df.groupBy(group_col).agg(
        F.count("*").alias("n"), percentiles.alias("value")
    )
    with_percents = summary.withColumn("pct", F.lit(list(percents)))
    exploded = with_percents.select(
        group_col, "n", F.inline(F.arrays_zip("pct", "value"))
    )
    return exploded.select(group_col, "pct", "n", "value")
