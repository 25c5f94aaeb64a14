"""Cluster near-duplicate documents using MinHash LSH bands and odd sketches.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share a band are candidates. Each is assigned to a block keyed by its lowest candidate
   id, which co-locates most of a cluster while shuffling each text once. Nodes are then compared
   within each block.
3. Band buckets that still span multiple clusters and blocks are compared using sketches only.
   A node similar to any member of another block is then compared against that block.

Each comparison estimates similarity from the odd sketches, then verifies it on the full sets.
Already connected pairs are skipped, so a cluster of n copies needs about n verifications.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import map_texts
from termloom.llm.columns import DIGEST, DOCUMENT_KEY, document_key, row_struct
from termloom.llm.components import connected_components, add_component_min
from termloom.llm.odd_sketches import Sketcher
from termloom.llm.staging import (
    build_document_lookup,
    build_lookup,
    build_sparse_lookup,
    staged,
)
from termloom.llm.tiles import map_tiles
from termloom.operators.lookup import Lookup
from termloom.runtime.arrow import matrix_to_list_array, values

_TILE_NODES = 1024
_SHINGLES_PER_BLOCK = 1 << 20


def _block_weight() -> Column:
    return F.col("n_shingles") + _SHINGLES_PER_BLOCK // _TILE_NODES


def _compute_sketches(documents: DataFrame, sketcher: Sketcher) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        shingle_sets = sketcher.shingle_sets(texts)
        signatures = sketcher.samples(shingle_sets)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
        )
        return [
            np.fromiter(map(len, shingle_sets), np.int64),
            digests[0::2],
            digests[1::2],
            matrix_to_list_array(sketcher.band_keys(signatures)),
            matrix_to_list_array(sketcher.odd_sketches(signatures)),
        ]

    sketch_schema = (
        "n_shingles bigint, digest_high bigint, digest_low bigint, bands array<bigint>, "
        "sketch array<bigint>"
    )
    texts = documents.select("doc_id", "text", *document_key())
    sketches = map_texts(texts, ["doc_id", *DOCUMENT_KEY], sketch_schema, sketch_batch)
    return staged(sketches.withColumn("node", F.monotonically_increasing_id()))


def _find_band_collisions(sketches: DataFrame) -> DataFrame:
    """Return (bucket, node, n_shingles, lowest) for band buckets with more than one node."""
    members = sketches.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("lowest"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return staged(
        build_sparse_lookup(shared_buckets.drop("size"), "bucket").join(
            members, "inner"
        )
    )


def _find_candidates(
    documents: DataFrame, sketches: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Return (node, anchor, block, n_shingles, sketch, text) per node with a band collision."""
    anchors = staged(
        collisions.groupBy("node", "n_shingles").agg(F.min("lowest").alias("anchor"))
    )
    skewed_anchors = (
        anchors.groupBy("anchor")
        .agg(F.ceil(F.sum(_block_weight()) * 2 / _SHINGLES_PER_BLOCK).alias("n_blocks"))
        .filter(F.col("n_blocks") > 1)
    )
    block = F.xxhash64(
        "anchor", F.pmod(F.hash("node"), F.coalesce("n_blocks", F.lit(1)))
    )
    blocks = (
        build_lookup(skewed_anchors, "anchor")
        .join(anchors)
        .select("node", "anchor", block.alias("block"))
    )
    candidate_sketches = sketches.select(
        "node", *DOCUMENT_KEY, "n_shingles", "sketch"
    ).join(blocks, "node")
    keyed_texts = documents.select(*document_key(), "text")
    candidates = build_document_lookup(candidate_sketches).join(keyed_texts, "inner")
    return staged(candidates.drop(*DOCUMENT_KEY).dropDuplicates(["node"]))


def _find_verified_edges(members: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return spanning edges (a, b) that connect the similar nodes of each bucket.

    Rows flagged `guest` (the probe side) are compared with rows flagged `host` (the build side).
    """
    min_estimate = sketcher.least_estimate

    def find_spanning_edges(batch: pa.RecordBatch) -> list[tuple[int, int]]:
        # Process probe-only rows first, so a build row can be skipped once it has been a probe.
        batch = batch.sort_by("host")
        nodes, roots, is_pending = (
            values(batch[name]).copy() for name in ("node", "root", "host")
        )
        sketches = values(batch["sketch"]).reshape(len(batch), -1)
        shingle_sets = sketcher.shingle_sets(batch["text"])
        edges = []
        for probe in np.flatnonzero(values(batch["guest"])):
            is_pending[probe] = False
            build_rows = np.flatnonzero(is_pending & (roots != roots[probe]))
            estimates = sketcher.estimate(sketches[build_rows], sketches[probe])
            for candidate in build_rows[
                np.argsort(-estimates)[: np.sum(estimates >= min_estimate)]
            ]:
                if roots[candidate] != roots[probe] and sketcher.confirms(
                    shingle_sets[candidate], shingle_sets[probe]
                ):
                    roots[roots == roots[candidate]] = roots[probe]
                    edges.append((nodes[candidate], nodes[probe]))
        return edges

    def compare_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> pa.RecordBatch:
        edges = [edge for tile in tiles for edge in find_spanning_edges(batch[tile])]
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    members = members.select(
        "bucket", "node", "host", "guest", "root", "n_shingles", "sketch", "text"
    )
    return map_tiles(
        members,
        _block_weight(),
        _SHINGLES_PER_BLOCK,
        compare_tiles,
        "a bigint, b bigint",
    )


def _find_intra_block_edges(candidates: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Find edges within blocks, replicating each anchor to its blocks to connect large clusters."""
    anchors = candidates.select(
        F.col("anchor").alias("node"), F.col("block").alias("bucket")
    )
    anchor_replicas = build_lookup(anchors.distinct(), "node").join(candidates, "inner")
    members = candidates.withColumn("bucket", F.col("block")).unionByName(
        anchor_replicas.filter(F.col("bucket") != F.col("block"))
    )
    role_columns = {"host": F.lit(True), "guest": F.lit(True), "root": F.col("node")}
    return _find_verified_edges(members.withColumns(role_columns), sketcher)


def _find_cross_block_candidates(
    candidates: DataFrame, collisions: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return (node, bucket) for each other block where the node may match a different cluster."""
    node_assignments = build_lookup(candidates.select("node", "block", "root"), "node")
    members = node_assignments.join(collisions.select("bucket", "node"), "inner")
    mixed_buckets = (
        members.groupBy("bucket", "root")
        .agg(
            F.count("*").alias("size"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "root"))["root"].alias("majority"),
            ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("mixed"),
        )
        .filter("mixed")
        .drop("mixed")
    )
    members = staged(build_lookup(mixed_buckets, "bucket").join(members, "inner"))
    members = build_lookup(candidates.select("node", "sketch"), "node").join(members)
    min_estimate = sketcher.least_estimate

    def compare_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> pa.RecordBatch:
        nodes, blocks, roots, is_build, is_probe, in_majority = (
            values(batch[name])
            for name in ("node", "block", "root", "host", "guest", "in_majority")
        )
        sketches = values(batch["sketch"]).reshape(len(batch), -1)
        node_block_pairs = set()
        for tile in tiles:
            build_rows = tile.start + np.flatnonzero(is_build[tile])
            for probe in tile.start + np.flatnonzero(is_probe[tile]):
                # If neither node is in the largest cluster, only the one in the higher block probes.
                is_eligible = (blocks[build_rows] < blocks[probe]) | in_majority[
                    build_rows
                ]
                candidate_rows = build_rows[
                    is_eligible & (roots[build_rows] != roots[probe])
                ]
                is_similar = (
                    sketcher.estimate(sketches[candidate_rows], sketches[probe])
                    >= min_estimate
                )
                target_blocks = set(blocks[candidate_rows[is_similar]].tolist()) - {
                    blocks[probe]
                }
                node_block_pairs.update(
                    (nodes[probe], block) for block in target_blocks
                )
        columns = np.array(list(node_block_pairs), np.int64).reshape(-1, 2).T
        return pa.record_batch(list(columns), ["node", "bucket"])

    # Skip pairs within a bucket's largest cluster, so a hot bucket costs only its size times
    # the number of nodes outside that cluster.
    in_majority = F.col("root") == F.col("majority")
    role_columns = {
        "host": F.lit(True),
        "guest": ~in_majority,
        "in_majority": in_majority,
    }
    schema = "node bigint, bucket bigint"
    return map_tiles(
        members.withColumns(role_columns), F.lit(1), _TILE_NODES, compare_tiles, schema
    ).distinct()


def _find_components(
    candidates: DataFrame, collisions: DataFrame, sketcher: Sketcher
) -> DataFrame:
    roots = connected_components(_find_intra_block_edges(candidates, sketcher))
    candidates = Lookup.of(roots, "node").join(candidates)
    candidates = candidates.withColumn("root", F.coalesce("root", "node"))
    probes = build_lookup(
        _find_cross_block_candidates(candidates, collisions, sketcher), "node"
    )
    if probes.table.isEmpty():
        return roots
    target_blocks = build_lookup(probes.table.select("bucket").distinct(), "bucket")
    build_side = target_blocks.join(
        candidates.withColumn("bucket", F.col("block")), "left_semi"
    )
    members = build_side.withColumn("host", F.lit(True)).unionByName(
        probes.join(candidates, "inner").withColumn("host", F.lit(False))
    )
    edges = _find_verified_edges(members.withColumn("guest", ~F.col("host")), sketcher)
    return connected_components(edges.union(roots.toDF("a", "b")))


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate clusters: connected components of documents with similar shingle sets.

    Text is split on ASCII whitespace, with A-Z lowercased. Null or blank texts have an empty
    shingle set and never match. A cluster's representative is the document with the smallest id;
    null ids sort last, and a hash of the text breaks ties. Empty input produces no clusters.
    """

    documents: DataFrame
    sketches: DataFrame
    groups: Lookup  # shingle set digest -> cluster representative (`first`); excludes singletons

    @classmethod
    def find(
        cls, documents: DataFrame, sketcher: Sketcher = Sketcher()
    ) -> NearDuplicates:
        """Find near-duplicate clusters in `documents` (doc_id, text and any other columns)."""
        sketches = _compute_sketches(documents, sketcher)
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        sort_key = F.struct(F.isnull("doc_id"), "doc_id", *DOCUMENT_KEY)
        nodes = staged(
            non_empty.groupBy(*DIGEST).agg(
                F.min("node").alias("node"),
                F.count("*").alias("rows"),
                F.min(sort_key).alias("first"),
            )
        )
        duplicate_digests = nodes.filter(F.col("rows") > 1).select(
            *DIGEST, F.col("node").alias("stands_in")
        )
        with_canonical = build_sparse_lookup(duplicate_digests, *DIGEST).join(non_empty)
        collisions = _find_band_collisions(
            with_canonical.filter(F.col("node") == F.coalesce("stands_in", "node"))
        )
        roots = _find_components(
            _find_candidates(documents, sketches, collisions), collisions, sketcher
        )
        clusters = (
            add_component_min(nodes, roots)
            .filter((F.col("rows") > 1) | F.col("component_first").isNotNull())
            .select(*DIGEST, F.coalesce("component_first", "first").alias("first"))
        )
        return cls(documents, sketches, build_lookup(clusters, *DIGEST))

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id, kept) for every row, including duplicates."""
        component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
        return (
            self.groups.join(self.sketches.select("doc_id", "n_shingles", *DIGEST))
            .select("doc_id", "n_shingles", component_id)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping each cluster's representative with all its columns.

        Among rows with the same id and text, keep the one whose other columns sort first as JSON.
        """
        is_representative = F.struct(*DOCUMENT_KEY) == F.struct(
            *(f"first.{key}" for key in DOCUMENT_KEY)
        )
        duplicate_keys = build_document_lookup(
            self.groups.join(self.sketches.select(*DOCUMENT_KEY, *DIGEST), "inner")
            .groupBy(*DOCUMENT_KEY, is_representative.alias("keep_one"))
            .count()
            .filter(~F.col("keep_one") | (F.col("count") > 1))
            .drop("count")
        )
        flagged = duplicate_keys.join(
            self.documents.select(row_struct(), *document_key())
        )
        deduplicated = flagged.filter(F.col("keep_one").isNull()).select("row")
        if not duplicate_keys.table.filter("keep_one").isEmpty():
            tied_rows = flagged.filter("keep_one").groupBy(*DOCUMENT_KEY)
            deduplicated = deduplicated.union(
                tied_rows.agg(F.min_by("row", F.to_json("row"))).drop(*DOCUMENT_KEY)
            )
        return deduplicated.select("row.*")
