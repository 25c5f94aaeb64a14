"""Top-k reports. Each task keeps only its local top k rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.runtime.partitioning import shuffle_width
from termloom.runtime.workspace import materialize

_MAX_MERGED_ROWS = 16_000_000


def top_rows(table: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first k rows under a total order, adding a 1-based `rank` after the limit."""
    rank = F.row_number().over(Window.orderBy(*order))
    return table.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def filter_top_k_candidates(table: DataFrame, level: Column, k: int) -> DataFrame:
    """Drop the rows that cannot be in the top k by `level`, an integer such as a count.

    A top-k merges k rows from every task into one partition, which is too many when k and the
    cluster are large. In that case, a histogram of `level` gives the exact threshold beforehand.
    """
    if k * shuffle_width(table.sparkSession) <= _MAX_MERGED_ROWS:
        return table
    materialized = materialize(table)
    histogram = materialized.groupBy(level.alias("level")).count()
    cumulative = histogram.withColumn(
        "total", F.sum("count").over(Window.orderBy(F.desc("level")))
    )
    threshold = cumulative.filter(F.col("total") >= k).agg(F.max("level")).first()[0]
    return (
        materialized if threshold is None else materialized.filter(level >= threshold)
    )


def top_rows_per_group(
    table: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first k rows of each group under a total order, with a 1-based `rank`."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    other_cols = [name for name in table.columns if name not in group_cols]
    return table.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= k
    )


def rounded_sort_key(value: Column | str, decimals: int = 9) -> Column:
    """Return a sort key under which doubles tie if equal when rounded to `decimals` places.

    It is much cheaper than `round`, which builds a decimal number for every row.
    """
    column = F.col(value) if isinstance(value, str) else value
    return F.rint(column * 10.0**decimals)
