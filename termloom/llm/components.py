"""Find the connected components of a graph of any size, and the minimum member of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.staging import build_lookup
from termloom.operators.lookup import Lookup
from termloom.runtime.arrow import values
from termloom.runtime.workspace import materialize

_MAX_EDGES_PER_TASK = 1 << 20


def find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node ID reachable from each node, given zero-based IDs and edges (a, b)."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    return parent


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([values(batch["a"]), values(batch["b"])]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
        roots = nodes[find_component_roots(*endpoints.reshape(2, -1), len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots})


def connected_components(
    edges: DataFrame, task_links: int = _MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return `(node, root)` for each node in `edges` (a, b), with one member as each component's root.

    Each pass relabels every node with whichever of itself and its neighbours has the lowest seeded
    hash, which contracts the graph geometrically. Once at most `task_links` edges remain, a single
    task computes the rest.
    """
    edges = materialize(edges.select("a", "b").filter(F.col("a") != F.col("b")))
    if edges.count() <= task_links:
        return materialize(
            edges.repartition(1).mapInArrow(
                _find_local_components, "node bigint, root bigint"
            )
        )

    priorities = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("name"))
        for endpoint in "ab"
    ]
    labels = build_lookup(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*priorities).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["name"].alias("name")),
        "node",
    )
    for endpoint in "ab":
        relabelled = labels.join(edges.withColumnRenamed(endpoint, "node"))
        edges = relabelled.drop("node").withColumnRenamed("name", endpoint)
    edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    roots = Lookup.of(connected_components(edges, task_links, seed + 1), "node")
    members = labels.table.select(
        F.col("node").alias("member"), F.col("name").alias("node")
    )
    return materialize(
        roots.join(members).select(
            F.col("member").alias("node"), F.coalesce("root", "node").alias("root")
        )
    )


def add_component_min(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `component_first` to `nodes` (node, first): the minimum `first` in the node's component.

    It is null for isolated nodes.
    """
    nodes = materialize(nodes.join(roots, "node", "left"))
    connected_nodes = nodes.filter(F.col("root").isNotNull())
    component_mins = connected_nodes.groupBy("root").agg(
        F.min("first").alias("component_first")
    )
    return build_lookup(component_mins, "root").join(nodes).drop("root")
