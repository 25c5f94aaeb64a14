import glob
from collections import Counter

from pyspark.sql import functions as F

from termloom.llm import queries, sharding
from termloom.llm.sharding import (
    ShardDirectory,
    address,
    read_manifest,
    find_shards_for_id,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_rows,
)


def _size_in_bytes(text):
    return len((text or "").encode()) + 8


def _split_into_buckets(rows, max_bytes, prefix=""):
    """Assign (bits, size) rows to bucket prefixes by recursively splitting oversized buckets."""
    if (
        sum(size for _, size in rows) <= max_bytes
        or len({bits for bits, _ in rows}) == 1
    ):
        return {bits: prefix for bits, _ in rows}
    halves = [[row for row in rows if row[0][len(prefix)] == bit] for bit in "01"]
    return _split_into_buckets(
        halves[0], max_bytes, prefix + "0"
    ) | _split_into_buckets(halves[1], max_bytes, prefix + "1")


def test_every_row_is_stored_once(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    actual = queries.hash_shards(spark, corpus_dir).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (i, _size_in_bytes(text)) for i, text in rows
    )


def test_hash_shards_match_recursive_bucket_splitting(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(queries, "_SHARD_BYTES", 200_000)
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = documents.select("doc_id", address(), "text").collect()
    buckets = _split_into_buckets(
        [(f"{row.address:060b}", _size_in_bytes(row.text)) for row in rows], 200_000
    )
    expected = {row.doc_id: "b" + buckets[f"{row.address:060b}"] for row in rows}
    actual = queries.hash_shards(spark, sample_dir).collect()
    assert {row.doc_id: row.shard for row in actual} == expected
    assert all(row.depth > 0 and row.shard_bytes <= 200_000 for row in actual)


def test_only_oversized_buckets_split(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_LEVEL_BITS", 6)
    rows = [(i, generate_text(i, 1 + i % 40)) for i in range(600)] + [
        (7, generate_text(i, 30)) for i in range(60)
    ]
    documents = make_documents_df(spark, rows)
    directory = ShardDirectory.build(documents, max_bytes=1500)
    actual = directory.assign(documents).select(address(), "text", "shard").collect()
    buckets = _split_into_buckets(
        [(f"{row.address:060b}", _size_in_bytes(row.text)) for row in actual], 1500
    )
    assert [row.shard for row in actual] == [
        "b" + buckets[f"{row.address:060b}"] for row in actual
    ]
    assert len(actual) == len(rows) and len(directory.levels) >= 3


def test_shard_files_respect_size_limit_with_duplicate_rows(spark, tmp_path):
    rows = (
        EDGE_CASE_ROWS
        + [(9, generate_text(9, 50))] * 60
        + [(i, generate_text(i, 50)) for i in range(10, 60)]
    )
    documents = make_documents_df(spark, rows)
    path = str(tmp_path / "out")
    sharded_df = write_shards(
        documents.withColumn("shard", F.lit(1)), path, max_bytes=3000
    )
    assert sort_rows(sharded_df.drop("shard").collect()) == sort_rows(
        documents.collect()
    )

    shard_sizes = Counter()
    for row in sharded_df.collect():
        shard_sizes[row.shard] += _size_in_bytes(row.text)
    manifest = read_manifest(spark, path).collect()
    assert {row.shard: row.shard_bytes for row in manifest} == shard_sizes
    assert [row.shard_documents for row in manifest if row.shard_bytes > 3000] == [1]
    assert len(glob.glob(f"{path}/shards/*/*.parquet")) == len(manifest)

    matching_shards = find_shards_for_id(
        read_manifest(spark, path), F.lit(33).cast("bigint")
    )
    assert (
        matching_shards.select("shard").collect()
        == sharded_df.filter("doc_id = 33").select("shard").collect()
    )


def test_adding_documents_only_splits_existing_shards(spark):
    rows = [(i, generate_text(i, 20)) for i in range(300)]
    before, after = (
        dict(
            ShardDirectory.build(df, 2500)
            .assign(df)
            .select("doc_id", "shard")
            .collect()
        )
        for df in (make_documents_df(spark, rows[:250]), make_documents_df(spark, rows))
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )
