"""Joins of large inputs with skewed keys, such as tokens, to a table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.ranking import top_rows
from termloom.runtime.partitioning import shuffle_width
from termloom.runtime.sizing import broadcast_limit, fits_broadcast, total_bytes
from termloom.runtime.workspace import materialize


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose size is checked once to choose a broadcast or a salted join."""

    table: DataFrame
    keys: tuple[str, ...]
    small: bool

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> Lookup:
        return cls(table, keys, fits_broadcast(table))

    @classmethod
    def measured(
        cls, table: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> tuple[Lookup, list]:
        """Like `of`, but also compute `aggregates` in the pass that measures the table."""
        n_bytes, *results = table.agg(total_bytes(table), *aggregates).first()
        return (
            cls(table, tuple(keys), n_bytes < broadcast_limit(table.sparkSession)),
            results,
        )

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join `rows` to the table; `how` is left, inner, left_semi or left_anti."""
        if self.small:
            return rows.join(F.broadcast(self.table), list(self.keys), how)
        return _salted_join(rows, self.table, list(self.keys), how)


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row. Spark cannot hash maps or variants, so such columns are cast to string."""
    hashable_cols = [
        (
            F.col(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else F.col(name)
        )
        for name, dtype in rows.dtypes
    ]
    return F.xxhash64(*hashable_cols)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Shuffle join with salting, so no key sends more than an even share of rows to one task.

    The key of rank r has at most 1/r of the rows, so n_partitions/r salts balance it, and keys
    beyond rank `n_partitions` need none. Salts hash the row's values, so retries are deterministic.
    """
    n_partitions = shuffle_width(rows.sparkSession)
    top_keys = top_rows(
        rows.groupBy(*keys).count(), [F.desc("count"), *keys], n_partitions
    )
    hot_keys = F.broadcast(
        materialize(
            top_keys.select(*keys, F.ceil(n_partitions / F.col("rank")).alias("_salts"))
        )
    )
    has_null_key = F.array_contains(F.array(*[F.isnull(key) for key in keys]), True)
    n_salts = F.when(has_null_key, n_partitions).otherwise(
        F.coalesce("_salts", F.lit(1))
    )
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(_row_hash(rows), n_salts)
    )
    replicated = (
        table.filter(~has_null_key)
        .join(hot_keys, keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
