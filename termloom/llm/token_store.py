"""Read and write a tokenized corpus, Huffman-encoded and sorted by document id.

A token store is a directory of three Parquet tables. Parquet is used only as a container format,
so that Spark can commit the output safely to any file system:

- `codebook` (id, bits): the code lengths that define the canonical Huffman code.
- `shards` (doc_id, shard, offset, n_tokens, code, checkpoints): one file per shard and one row per
  document. `code` is the MSB-first bit stream, `checkpoints` holds the bit offset of every 128th
  token, and `offset` is the document's token offset within the shard.
- `index` (shard, shard_start): the global token offset of each shard. This table is written last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.llm.batches import (
    split_batches_by_size,
    concat_bytes,
    sizes_to_offsets,
    split_bytes,
)
from termloom.llm.huffman import BLOCK_IDS, HuffmanCode, block_counts, code_lengths
from termloom.llm.staging import staged
from termloom.llm.tokenization import tokenize
from termloom.operators.lookup import Lookup
from termloom.runtime import files
from termloom.runtime.arrow import map_rows, to_list_array, values
from termloom.runtime.partitioning import shuffle_width

_CODEBOOK_SCHEMA = "id bigint, bits bigint"
_INDEX_SCHEMA = "shard int, shard_start bigint"
_SHARD_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, code binary, "
    "checkpoints array<bigint>"
)
_MIN_IDS_PER_SHARD = 1 << 18
_CELLS_PER_ID = 16


def _collect_by_token_id(df: DataFrame) -> np.ndarray:
    """Collect (id, value) rows into an array indexed by token id, bounded by vocabulary size."""
    ids, token_values = map(values, df.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = token_values
    return dense


def _count_token_ids(tokens: DataFrame, id_type: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in split_batches_by_size(batches, "ids"):
            ids = np.frombuffer(concat_bytes(batch["ids"])[0], id_type)
            counts = np.bincount(ids, minlength=len(total))
            total = counts + np.pad(total, (0, len(counts) - len(total)))
        yield pa.record_batch({"id": np.flatnonzero(total), "n": total[total > 0]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    return _collect_by_token_id(partial_counts.groupBy("id").agg(F.sum("n")))


def _encode_shards(
    sorted_df: DataFrame, lengths: np.ndarray, id_type: np.dtype
) -> DataFrame:
    """Huffman-encode each partition as one shard."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, token_offset = HuffmanCode(lengths), 0
        for batch in split_batches_by_size(batches, "ids"):
            ids = np.frombuffer(concat_bytes(batch["ids"])[0], id_type)
            sizes = values(batch["n_tokens"])
            data, byte_offsets, checkpoints = codec.encode(ids, sizes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": token_offset + sizes_to_offsets(sizes)[:-1],
                    "n_tokens": sizes,
                    "code": split_bytes(data, byte_offsets),
                    "checkpoints": to_list_array(checkpoints, block_counts(sizes)),
                }
            )
            token_offset += len(ids)

    shard = F.spark_partition_id().alias("shard")
    return sorted_df.select("doc_id", shard, "n_tokens", "ids").mapInArrow(
        encode, _SHARD_SCHEMA
    )


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    max_code_bits: int = 18,
    shard_ids: int = 1 << 26,
) -> None:
    """Tokenize `documents` (doc_id, text) into a new store with about `shard_ids` tokens per shard.

    A single Huffman code is built from corpus-wide token counts. Null or empty text is stored as
    just `end_id`. No rows are dropped: rows with the same `doc_id` are ordered by token hash, and
    null ids sort last. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    files.require_path_absent(spark, path)
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    tokens, id_type = tokenize(documents, tokenizer_file, end_id)
    # A materialized row id lets range partitioning split even identical rows across shards.
    tokens = staged(
        tokens.withColumns(
            {"content": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
        )
    )

    counts = _count_token_ids(tokens, id_type)
    lengths = code_lengths(counts, max_code_bits)
    used_ids = np.flatnonzero(counts)
    codebook = pa.table({"id": used_ids, "bits": lengths[used_ids].astype(np.int64)})
    spark.createDataFrame(codebook).coalesce(1).write.parquet(f"{path}/codebook")

    n_ids = int(counts.sum())
    n_shards = max(
        n_ids // shard_ids + 1, min(shuffle_width(spark), n_ids // _MIN_IDS_PER_SHARD)
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "content", "row"]
    sorted_df = tokens.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    _encode_shards(sorted_df, lengths, id_type).write.parquet(
        f"{path}/shards", compression="snappy"
    )

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    shard_sizes = shards.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/index"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, code_bytes, ids) for each stored document.

    `start` is the document's global token offset, and `ids` holds its token ids packed as
    little-endian unsigned 32-bit integers.
    """
    codec = HuffmanCode(
        _collect_by_token_id(
            spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{path}/codebook")
        )
    )
    index = Lookup.of(
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index"), "shard"
    )
    encoded_df = index.join(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    ).withColumns(
        {
            "start": F.col("shard_start") + F.col("offset"),
            "code_bytes": F.length("code").cast("bigint"),
        }
    )

    def decode(batch: pa.RecordBatch) -> list:
        sizes = values(batch["n_tokens"])
        ids = codec.decode(
            *concat_bytes(batch["code"]), values(batch["checkpoints"]), sizes
        )
        return [split_bytes(ids.astype("<u4", copy=False), 4 * sizes_to_offsets(sizes))]

    def estimate_cells(batch: pa.RecordBatch) -> np.ndarray:
        return (values(batch["n_tokens"]) + BLOCK_IDS) * _CELLS_PER_ID

    passthrough_cols = ["doc_id", "start", "n_tokens", "code_bytes"]
    return map_rows(encoded_df, passthrough_cols, "ids binary", decode, estimate_cells)
