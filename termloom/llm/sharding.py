"""Partition a corpus into bounded-size shards using extendible hashing.

A document's address is a hash of its id followed by a hash of its text. A bucket holds the
addresses that share its bit prefix, and splits on the next bit only while it exceeds the size
limit. The directory maps an address prefix to its bucket. It is organized in 12-bit levels so that
one deep bucket does not double the size of the whole directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.llm.columns import row_struct
from termloom.llm.staging import build_lookup
from termloom.operators.lookup import Lookup
from termloom.runtime import files
from termloom.runtime.partitioning import shuffle_width
from termloom.runtime.workspace import materialize

_ID_BITS, _TEXT_BITS, _LEVEL_BITS = 36, 24, 12
_ADDRESS_BITS = _ID_BITS + _TEXT_BITS
_ID_BYTES = 8


def document_bytes() -> Column:
    """Return the size counted towards the shard limit: the UTF-8 text plus 8 bytes for the id."""
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return (text_bytes + _ID_BYTES).alias("n_bytes")


def _id_bits(doc_id: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _ID_BITS)


def address() -> Column:
    """Return a document's 60-bit hash address. The text bits only matter for duplicate ids."""
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 64 - _TEXT_BITS)
    return (F.shiftleft(_id_bits("doc_id"), _TEXT_BITS) + text_hash).alias("address")


def _address_prefix(bits: int) -> Column:
    return F.shiftright("address", _ADDRESS_BITS - bits)


def _find_leaf_buckets(
    addresses: DataFrame, depths: range, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets at `depths`: those that need no split although their parent did."""

    def needs_split(n_bytes: Column, n_addresses: Column) -> Column:
        return (n_bytes > max_bytes) & (n_addresses > 1)

    agg_exprs = [F.sum(name).alias(name) for name in ("n_bytes", "n_addresses")]
    agg_exprs.append(F.max("largest").alias("largest"))
    siblings = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splits = needs_split(
        F.sum("n_bytes").over(siblings), F.sum("n_addresses").over(siblings)
    )
    return (
        addresses.groupBy(_address_prefix(depths[-1]).alias("cell"))
        .agg(*agg_exprs)
        .withColumn("depth", F.explode(F.lit(list(depths))))
        .groupBy(
            "depth", F.expr(f"shiftright(cell, {depths[-1]} - depth)").alias("prefix")
        )
        .agg(*agg_exprs)
        .withColumn("exists", (F.col("depth") == 0) | parent_splits)
        .filter(F.col("exists") & ~needs_split(F.col("n_bytes"), F.col("n_addresses")))
    )


def _build_directory_slots(buckets: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """Build a directory of global depth `bits`. Shallower buckets occupy multiple slots."""
    start, end = (
        F.expr(f"shiftleft(prefix + {step}, {bits} - depth)") for step in (0, 1)
    )
    name = F.concat(F.lit("b"), F.lpad(F.bin("prefix"), F.col("depth"), "0"))
    page_rows = F.greatest(F.floor(max_bytes / F.col("largest")), F.lit(1))
    needs_overflow = (F.col("n_bytes") > max_bytes) & (
        F.col("n_bytes") > F.col("largest")
    )
    bucket = F.struct(
        name.alias("name"), F.when(needs_overflow, page_rows).alias("page_rows")
    )
    slot = F.explode(F.sequence(start, end - 1))
    return buckets.select(slot.alias("slot"), bucket.alias("entry"))


@dataclass(frozen=True)
class ShardDirectory:
    """An extendible hash directory with a prefix length and slot lookup per non-empty level."""

    levels: tuple[tuple[int, Lookup], ...]
    n_buckets: int
    overflows: bool

    @classmethod
    def build(cls, documents: DataFrame, max_bytes: int) -> ShardDirectory:
        """Split buckets until each holds at most `max_bytes` of `documents` (doc_id, text)."""
        pending = materialize(
            documents.select(address(), document_bytes())
            .groupBy("address")
            .agg(F.sum("n_bytes").alias("n_bytes"), F.max("n_bytes").alias("largest"))
            .withColumn("n_addresses", F.lit(1))
        )
        levels, n_buckets, has_overflow = [], 0, False
        n_pending = pending.count()
        depths = range(_LEVEL_BITS + 1)
        while n_pending:
            buckets = materialize(_find_leaf_buckets(pending, depths, max_bytes))
            needs_overflow = F.col("n_bytes") > F.greatest("largest", F.lit(max_bytes))
            n_leaves, bits, n_assigned, n_overflowing = buckets.agg(
                F.count("*"),
                F.max("depth"),
                F.sum("n_addresses"),
                F.count_if(needs_overflow),
            ).first()
            if n_leaves:
                slots = build_lookup(
                    _build_directory_slots(buckets, bits, max_bytes), "slot"
                )
                levels.append((bits, slots))
                pending = slots.join(
                    pending.withColumn("slot", _address_prefix(bits)), "left_anti"
                )
                n_buckets = n_buckets + n_leaves
                n_pending = n_pending - n_assigned
                has_overflow |= n_overflowing > 0
            depths = range(depths.stop, depths.stop + _LEVEL_BITS)
        return cls(tuple(levels), n_buckets, has_overflow)

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add a `shard` name column to the documents that the directory was built from.

        A shard name is `b` followed by the bucket's bit prefix. Null ids and texts are hashed like
        any other value. Rows with the same id and text cannot be split by hash, so if they exceed
        the limit they go to overflow shards, whose names have a hyphenated suffix. A shard exceeds
        the limit only if it holds a single oversized document. Any existing `shard` is replaced.
        """
        null_bucket = F.lit(None).cast("struct<name string, page_rows bigint>")
        rows = documents.select(row_struct(), address(), null_bucket.alias("bucket"))
        if self.overflows:
            rows = rows.withColumn("part", F.spark_partition_id())
        for bits, slots in self.levels:
            rows = slots.join(rows.withColumn("slot", _address_prefix(bits)))
            rows = rows.withColumn("bucket", F.coalesce("bucket", "entry")).drop(
                "slot", "entry"
            )

        def add_shard_name(df: DataFrame, *suffixes: Column) -> DataFrame:
            df = df.withColumn("shard", F.concat_ws("-", "bucket.name", *suffixes))
            row = F.col("row").withField("shard", F.col("shard"))
            return df.select(row.alias("row")).select("row.*")

        if not self.overflows:
            return add_shard_name(rows)
        # Each input partition fills its own overflow shards, so no task gets all the duplicates.
        page_rows = F.col("bucket.page_rows")
        window = Window.partitionBy("address", "part").orderBy(
            F.xxhash64(F.to_json("row"))
        )
        page = F.floor((F.row_number().over(window) - 1) / page_rows)
        overflow_rows = add_shard_name(
            rows.filter(page_rows.isNotNull()), F.col("part"), page
        )
        return add_shard_name(rows.filter(page_rows.isNull())).union(overflow_rows)


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = 256 << 20
) -> DataFrame:
    """Write one Parquet file per shard and a manifest to a new path, and return the stored rows.

    All columns are preserved; see `ShardDirectory.assign`. Empty input produces no shards.
    """
    spark = documents.sparkSession
    files.require_path_absent(spark, path)
    directory = ShardDirectory.build(documents, max_bytes)
    sharded_docs = directory.assign(documents)
    sharded_docs.repartition(
        max(shuffle_width(spark), directory.n_buckets), "shard"
    ).write.parquet(f"{path}/shards", partitionBy="shard", compression="zstd")
    stored_docs = spark.read.schema(sharded_docs.schema).parquet(f"{path}/shards")
    manifest = stored_docs.groupBy("shard").agg(
        F.count("*").alias("shard_documents"),
        F.sum(document_bytes()).alias("shard_bytes"),
    )
    depth = F.length(F.substring_index("shard", "-", 1)) - 1
    manifest.withColumn("depth", depth).write.parquet(f"{path}/manifest")
    return stored_docs


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read (shard, shard_documents, shard_bytes, depth) for each shard under `path`."""
    schema = "shard string, shard_documents bigint, shard_bytes bigint, depth int"
    return spark.read.schema(schema).parquet(f"{path}/manifest")


def find_shards_for_id(manifest: DataFrame, doc_id: Column) -> DataFrame:
    """Filter the manifest to shards that may contain `doc_id`, which must have the stored type."""
    bits = F.lpad(F.bin(_id_bits(doc_id)), _ID_BITS, "0")
    bucket_prefix = F.substring(F.substring_index("shard", "-", 1), 2, _ID_BITS)
    return manifest.filter(F.startswith(bits, bucket_prefix))
