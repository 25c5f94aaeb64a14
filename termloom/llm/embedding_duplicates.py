"""Cluster near-duplicate embeddings using binary codes and multi-index Hamming tables.

Identical vectors are deduplicated into one weighted node. Nodes that share a label and a key in any
table are first compared by Hamming distance, and only the resulting candidates are joined to their
vectors for reranking. Each tile returns link counts and a spanning forest instead of individual
pairs, and a pair is counted only in the first table where it collides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import sizes_to_offsets, concat_ranges
from termloom.llm.columns import DIGEST, digest
from termloom.llm.components import (
    connected_components,
    find_component_roots,
    add_component_min,
)
from termloom.llm.quantisation import Quantiser, normalize_rows
from termloom.llm.staging import build_lookup, staged
from termloom.llm.tiles import TileFunction, map_tiles
from termloom.runtime.arrow import lengths, map_rows, matrix_to_list_array, values

_TILE_VECTORS = 512
# Target bucket size for the largest label, used to choose the key length.
_VECTORS_PER_BUCKET = 256
_MIN_KEY_BITS = 8
_MAX_SAMPLE_ELEMENTS = 1 << 22


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _to_normalized_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to unit-norm rows of size `dim`.

    Shorter vectors are zero-padded. Elements of longer vectors are summed by index modulo `dim`.
    """
    sizes = lengths(vectors)
    elements = values(vectors)
    if (sizes != dim).any():
        flat_idx = (
            np.repeat(np.arange(len(sizes)) * dim, sizes)
            + concat_ranges(0, sizes) % dim
        )
        elements = np.bincount(flat_idx, elements, len(sizes) * dim)
    return normalize_rows(elements.reshape(-1, dim))


def _fit(
    nodes: DataFrame, min_cosine: float, recall: float, max_sample: int
) -> Quantiser:
    dim, max_group_size = (
        nodes.groupBy("label", F.size("vector").alias("width"))
        .count()
        .agg(F.max(F.struct("count", "width"))["width"], F.max("count"))
        .first()
    )
    if not dim:
        return Quantiser(np.zeros(1), np.zeros((1, 0)))
    sample_size = max(1, min(max_sample, _MAX_SAMPLE_ELEMENTS // dim))
    sample = (
        nodes.orderBy(*DIGEST).limit(sample_size).select("vector").toArrow()["vector"]
    )
    key_bits = max(_MIN_KEY_BITS, (max_group_size // _VECTORS_PER_BUCKET).bit_length())
    return Quantiser.fit(
        _to_normalized_matrix(sample.combine_chunks(), dim),
        key_bits,
        min_cosine,
        recall,
    )


def _quantise_vectors(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Return (node, code, buckets) with one bucket per table, scoped by label and vector length."""

    def encode(batch: pa.RecordBatch) -> list:
        vectors = _to_normalized_matrix(batch["vector"], len(quantiser.mean))
        return [matrix_to_list_array(matrix) for matrix in quantiser.encode(vectors)]

    def estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return 4 * (lengths(batch["vector"]) + sum(quantiser.projection.shape))

    nodes = nodes.select(
        "node", F.xxhash64("label", F.size("vector")).alias("kind"), "vector"
    )
    code_schema = "code array<bigint>, keys array<bigint>"
    encoded = staged(
        map_rows(nodes, ["node", "kind"], code_schema, encode, estimate_row_sizes)
    )
    buckets = F.transform("keys", lambda key, table: F.xxhash64("kind", table, key))
    return encoded.select("node", "code", buckets.alias("buckets"))


def _iter_candidate_pairs(
    rows: pa.RecordBatch, tiles: list[slice], quantiser: Quantiser
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield tiles with their query (`guest`) and target (`host`) pairs within the Hamming radius.

    Pairs that also collide in an earlier table are skipped to avoid double counting.
    """
    tables, is_target, is_query = (
        values(rows[name]) for name in ("table", "host", "guest")
    )
    all_codes = values(rows["code"]).reshape(len(rows), -1)
    key_masks = quantiser.key_masks()
    for tile in tiles:
        codes = all_codes[tile]
        queries = np.flatnonzero(is_query[tile])
        targets = np.flatnonzero(is_target[tile])
        in_radius = quantiser.within_radius(codes[queries], codes[targets]) & (
            queries[:, None] != targets
        )
        if in_radius.any():
            src, dst = np.nonzero(in_radius)
            src, dst = queries[src], targets[dst]
            for mask in key_masks[: tables[tile.start]]:
                keys_differ = ((codes[src] ^ codes[dst]) & mask).any(axis=1)
                src, dst = src[keys_differ], dst[keys_differ]
            yield tile, src, dst


def _map_buckets(entries: DataFrame, compare: TileFunction, schema: str) -> DataFrame:
    members = entries.withColumns({"host": F.lit(True), "guest": F.lit(True)})
    return map_tiles(members, F.lit(1), _TILE_VECTORS, compare, schema)


def _find_candidates(encoded: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Return the entries (node, code, table, bucket) with a candidate match, using codes only."""
    entries = encoded.select(
        "node", "code", F.posexplode("buckets").alias("table", "bucket")
    )
    columns = entries.columns

    def compare_codes(rows: pa.RecordBatch, tiles: list[slice]) -> pa.RecordBatch:
        is_candidate = np.zeros(len(rows), bool)
        for tile, queries, _ in _iter_candidate_pairs(rows, tiles, quantiser):
            is_candidate[tile][queries] = True
        return rows.select(columns).filter(is_candidate)

    return _map_buckets(
        entries, compare_codes, entries.schema.toNullable().toDDL()
    ).distinct()


def _rerank_candidates(
    entries: DataFrame, quantiser: Quantiser, min_cosine: float
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Returns (node, n_links, root): each node's linked row count and component root within a tile.
    """

    def compare_vectors(rows: pa.RecordBatch, tiles: list[slice]) -> pa.RecordBatch:
        nodes = values(rows["node"])
        weights = values(rows["rows"])
        elements = values(rows["vector"])
        offsets = sizes_to_offsets(lengths(rows["vector"]))
        n_links = np.zeros(len(rows), np.int64)
        roots = nodes.copy()
        for tile, src, dst in _iter_candidate_pairs(rows, tiles, quantiser):
            size = tile.stop - tile.start
            vectors = elements[offsets[tile.start] : offsets[tile.stop]].reshape(
                size, -1
            )
            vectors = normalize_rows(vectors)
            is_similar = (vectors @ vectors.T)[src, dst] >= min_cosine
            src, dst = src[is_similar], dst[is_similar]
            n_links[tile] = np.bincount(src, weights[tile][dst], size)
            roots[tile] = nodes[tile][find_component_roots(src, dst, size)]
        is_linked = (n_links > 0) | (roots != nodes)
        return pa.record_batch(
            {"node": nodes, "n_links": n_links, "root": roots}
        ).filter(is_linked)

    return staged(
        _map_buckets(
            entries, compare_vectors, "node bigint, n_links bigint, root bigint"
        )
    )


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.995,
    max_sample: int = 8192,
) -> DataFrame:
    """Group `embeddings` (vec_id, embedding, label) into connected components of near-duplicates.

    Returns (vec_id, n_links, component_id, kept) for each input row.

    Two rows are linked if their labels are equal and their double-precision cosine similarity is
    at least `min_cosine`. There are no false positives. The binary codes are trained on at most
    `max_sample` vectors and sized to reach `recall` for pairs exactly at the threshold; recall is
    higher for more similar pairs. Every vector is indexed, and bucket sizes are not capped. If no
    code reaches `recall`, a warning is logged and all vectors within a label are compared by brute
    force, tile by tile.

    A row has no links if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Duplicate rows are linked to
    each other and are all returned. Null ids sort last. Other columns are ignored, and an empty
    input produces no rows.
    """
    vector = F.when(
        _is_valid_vector(F.col("embedding")) & F.isnotnull("label"), F.col("embedding")
    )
    rows = embeddings.select("vec_id", "label", vector.alias("vector"))
    rows = rows.select("*", *digest("label", "vector"))
    nodes = staged(
        rows.filter(F.col("vector").isNotNull())
        .groupBy(*DIGEST, "label", "vector")
        .agg(F.count("*").alias("rows"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    quantiser = _fit(nodes, min_cosine, recall, max_sample)
    candidates = build_lookup(
        _find_candidates(_quantise_vectors(nodes, quantiser), quantiser), "node"
    )
    entries = candidates.join(nodes.select("node", "rows", "vector"), "inner")
    matches = _rerank_candidates(entries, quantiser, min_cosine)
    roots = connected_components(
        matches.select("node", "root").distinct().toDF("a", "b")
    )
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("others"))
    components = (
        add_component_min(
            nodes.drop("label", "vector").join(link_counts, "node", "left"), roots
        )
        .select(
            *DIGEST,
            (F.coalesce("others", F.lit(0)) + F.col("rows") - 1).alias("n_links"),
            F.least("component_first", "first").alias("component_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    return (
        build_lookup(components, *DIGEST)
        .join(rows.select("vec_id", *DIGEST))
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
