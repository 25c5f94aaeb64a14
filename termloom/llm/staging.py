"""Staging tables on shared storage, and lookup joins against them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.columns import DOCUMENT_KEY
from termloom.operators.lookup import Lookup
from termloom.runtime.workspace import materialize, scratch_path

# Maximum Bloom filter size in 64-bit words (16 MiB). Each key sets three bits in one word; at the
# maximum number of keys per word, the false positive rate is about 50%.
_FILTER_WORDS = 1 << 21
_USUAL_WORD_KEYS, _MOST_WORD_KEYS = 4, 32


def staged(table: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a large table as compressed Parquet, valid until the application ends.

    Unlike a checkpoint, this allows column pruning in downstream reads.
    """
    spark = table.sparkSession
    path = scratch_path(spark, "staged")
    table.write.parquet(
        path, partitionBy=list(partition_by) or None, compression="zstd"
    )
    return spark.read.schema(table.schema).parquet(path)


def materialize_and_free(table: DataFrame) -> DataFrame:
    """Materialize a table and delete its shuffle files without waiting for garbage collection."""
    materialized = materialize(table)
    table._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized


def build_lookup(table: DataFrame, *keys: str) -> Lookup:
    """Materialize a lookup table that uses a broadcast join if small, or else a salted join."""
    return Lookup.of(materialize(table), *keys)


class SparseLookup(Lookup):
    """A lookup table with a low match rate, such as the duplicates in a corpus.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead and only
    rows that pass are shuffled. The join resolves false positives, so results match `Lookup`.
    """

    def _sifted(self, rows: DataFrame, n_words: int) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into candidate matches and definite non-matches using a Bloom filter."""
        dtypes = dict(self.table.dtypes)
        key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in self.keys))
        word_idx = F.pmod(F.shiftright(key_hash, 18), n_words)
        one = F.lit(1).cast("bigint")
        positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        mask = reduce(
            Column.bitwiseOR,
            (F.call_function("shiftleft", one, pos) for pos in positions),
        )
        words = self.table.groupBy(word_idx.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        bloom_filter = F.broadcast(materialize(words))
        probed = rows.withColumn("_word", word_idx).join(bloom_filter, "_word", "left")
        may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            probed.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )

    def _shuffled(self, rows: DataFrame, how: str) -> DataFrame:
        return super().join(rows, how)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        if self.small:
            return super().join(rows, how)
        if (n_keys := self.table.count()) > _FILTER_WORDS * _MOST_WORD_KEYS:
            return self._shuffled(rows, how)
        candidates, unmatched = self._sifted(
            rows, min(n_keys // _USUAL_WORD_KEYS + 1, _FILTER_WORDS)
        )
        joined = self._shuffled(candidates, how)
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)


def build_sparse_lookup(table: DataFrame, *keys: str) -> Lookup:
    """Like `build_lookup`, but for joins where most input rows have no match."""
    return SparseLookup.of(materialize(table), *keys)


class DocumentLookup(SparseLookup):
    """A sparse lookup table of documents, joined without salting.

    Duplicate texts with different ids have different join keys, so salting would add a needless
    scan of all texts. Only rows duplicated with the same id create a hot key, which AQE splits.
    """

    def _shuffled(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.table.hint("merge"), list(self.keys), how)


def build_document_lookup(table: DataFrame) -> Lookup:
    """Like `build_sparse_lookup`, with the `document_key` columns as the join key."""
    return DocumentLookup.of(materialize(table), *DOCUMENT_KEY)
