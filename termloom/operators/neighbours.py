"""Exact k-nearest-neighbour search for every row, in a low-dimensional space.

A k-d tree partitions the points into cells of about equal size. It is built a few hundred branches
at a time and stays a DataFrame, so nothing is collected or broadcast. A point's own cell gives its
search radius. The search then descends only into cells whose bounding boxes are within that radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.lookup import Lookup
from termloom.operators.ranking import top_rows_per_group
from termloom.runtime import arrow
from termloom.runtime.partitioning import shuffle_width
from termloom.runtime.workspace import materialize

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]

_LEVEL_BITS = 8
_SAMPLES_PER_BRANCH = 32
# Maximum offset that spreads identical points across cells. Applied only for cell assignment.
_JITTER = 1e-9
_PAIR_CELLS = 4


def _to_matrix(rows: pa.RecordBatch | pa.Table, column: str = "point") -> np.ndarray:
    return arrow.values(rows[column]).reshape(len(rows), -1)


def _cogroup_by_cell(
    build_side: DataFrame,
    probe_side: DataFrame,
    bits: int,
    host: Callable[[pa.Table], BatchTransform],
    schema,
) -> DataFrame:
    """Cogroup a small build side with a streamed probe side over 2 ** `bits` cells.

    `host` takes a cell's build rows and returns the transform for its probe batches. When there
    are fewer cells than tasks, build rows are replicated and probes are salted across the replicas.
    """
    n_partitions = shuffle_width(build_side.sparkSession)
    n_salts = max(2 * n_partitions >> bits, 1)
    first_replica = F.col("cell") * n_salts
    build_cols = {
        "copy": F.explode(F.sequence(first_replica, first_replica + n_salts - 1)),
        "visits": F.lit(0),
    }
    salt = F.pmod(F.xxhash64("node", F.lit(bits)), n_salts)
    combined = build_side.withColumns(build_cols).unionByName(
        probe_side.withColumns({"copy": first_replica + salt, "visits": F.lit(1)}),
        allowMissingColumns=True,
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        replica, build_batches, transform = None, [], None
        for batch in batches:
            keys = 2 * batch["copy"].to_numpy() + batch["visits"].to_numpy()
            for key, start, size in zip(
                *np.unique(keys, return_index=True, return_counts=True)
            ):
                rows = batch.slice(start, size)
                if key // 2 != replica:
                    replica = key // 2
                    build_batches = []
                    transform = None
                if key % 2 == 0:
                    build_batches.append(rows)
                    continue
                transform = transform or host(
                    pa.Table.from_batches(build_batches, batch.schema)
                )
                row_costs = np.full(size, _PAIR_CELLS * sum(map(len, build_batches)))
                yield from map(transform, arrow.split_batch(rows, row_costs))

    partitioned = combined.repartition(n_partitions, "copy")
    return partitioned.sortWithinPartitions("copy", "visits").mapInArrow(
        process_partition, schema
    )


def _jitter_points(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return _to_matrix(rows) + _JITTER * rows["jitter"].to_numpy()[:, None]


def _make_splitter(sample: pa.Table, bits: int, columns: list[str]) -> BatchTransform:
    """Build a transform that bisects a cell `bits` times at the highest-variance axis's median."""
    axes = np.zeros(1 << bits, np.intp)
    thresholds = np.zeros(1 << bits)
    points_by_branch = (
        {1: _jitter_points(sample.sort_by("node"))} if len(sample) else {}
    )
    for branch in range(1, 1 << bits):
        if len(points := points_by_branch.pop(branch, [])):
            axes[branch] = points.var(axis=0).argmax()
            thresholds[branch] = np.median(points[:, axes[branch]])
            is_above = points[:, axes[branch]] > thresholds[branch]
            points_by_branch[2 * branch], points_by_branch[2 * branch + 1] = (
                points[~is_above],
                points[is_above],
            )

    def split(rows: pa.RecordBatch) -> pa.RecordBatch:
        points = _jitter_points(rows)
        branches = np.ones(len(rows), np.int64)
        for _ in range(bits):
            branches = 2 * branches + (
                points[np.arange(len(rows)), axes[branches]] > thresholds[branches]
            )
        cells = (rows["cell"].to_numpy() - 1 << bits) + branches
        return rows.select(columns).append_column("cell", pa.array(cells))

    return split


def _make_router(boxes: pa.Table) -> BatchTransform:
    """Build a transform that routes each probe to the branches that may contain a closer point."""
    low = _to_matrix(boxes, "low")
    high = _to_matrix(boxes, "high")
    branches = boxes["branch"].to_numpy()

    def route(probes: pa.RecordBatch) -> pa.RecordBatch:
        squared_distances = np.zeros((len(probes), len(boxes)))
        for x, lower, upper in zip(_to_matrix(probes).T[:, :, None], low.T, high.T):
            squared_distances += (x - x.clip(lower, upper)) ** 2
        radius = probes["radius"].to_numpy()[:, None] - _JITTER
        probe_idx, box_idx = np.nonzero(np.sqrt(squared_distances) < radius)
        routed = probes.select(["node", "point", "radius", "home"]).take(probe_idx)
        return routed.append_column("cell", pa.array(branches[box_idx]))

    return route


def _make_searcher(residents: pa.Table, k: int) -> BatchTransform:
    """Build a transform that finds each probe's k nearest neighbours in a cell.

    The probe's own point and any points beyond its search radius are excluded.
    """
    residents = residents.sort_by("node").combine_chunks()
    points = _to_matrix(residents)
    nodes = residents["node"].to_numpy()
    centre = points.mean(axis=0)
    n_nearest = min(k, len(points))
    centred = points - centre

    def search(probes: pa.RecordBatch) -> pa.RecordBatch:
        queries = _to_matrix(probes)
        query_nodes = probes["node"].to_numpy()[:, None]
        distance_keys = (centred**2).sum(axis=1) - 2 * (queries - centre) @ centred.T
        distance_keys[query_nodes == nodes] = np.inf
        nearest = np.argpartition(distance_keys, n_nearest - 1, axis=1)[:, :n_nearest]
        distances = np.linalg.norm(points[nearest] - queries[:, None], axis=2)
        is_match = (nodes[nearest] != query_nodes) & (
            distances <= probes["radius"].to_numpy()[:, None]
        )
        fields = [
            distances[is_match],
            residents["members"].chunk(0).take(nearest[is_match]),
        ]
        matches = pa.StructArray.from_arrays(fields, ["distance", "members"])
        result = probes.select(["node", "point", "cell"])
        return result.append_column(
            "found", arrow.to_list_array(matches, is_match.sum(axis=1))
        )

    return search


def _bounding_box_corner(
    aggregate: Callable[[Column], Column], column: str, dimensions: int
) -> Column:
    return F.array(
        *(aggregate(F.col(column)[axis]) for axis in range(dimensions))
    ).alias(column)


@dataclass(frozen=True)
class _KDTree:
    """A k-d tree of `(node, point, members, cell)` rows. `levels` holds cell id bits per level."""

    points: DataFrame
    levels: tuple[int, ...]
    dimensions: int

    @classmethod
    def build(cls, points: DataFrame, cell_points: int) -> _KDTree:
        """Build the tree from sampled splits. Sampling affects only how balanced the cells are."""
        n_points, dimensions = points.agg(F.count("*"), F.max(F.size("point"))).first()
        depth = math.ceil(math.log2(max(n_points / cell_points, 1)))
        jitter = F.xxhash64("node", F.lit("jitter")) / 2.0**63
        points = points.select("node", "point", "members", jitter.alias("jitter"))
        columns, levels = points.columns, []
        points = points.withColumn("cell", F.lit(0).cast("bigint"))
        while bits := min(_LEVEL_BITS, depth - sum(levels)):
            n_samples = _SAMPLES_PER_BRANCH << sum(levels) + bits
            sample = points.filter(F.pmod(F.xxhash64("node"), n_points) < n_samples)
            make_splitter = partial(_make_splitter, bits=bits, columns=columns)
            schema = points.schema
            points = _cogroup_by_cell(
                sample, points, sum(levels), make_splitter, schema.toNullable()
            )
            points = materialize(points)
            levels = [*levels, bits]
        return cls(points.drop("jitter"), tuple(levels), dimensions or 0)

    def _boxes(self) -> list[DataFrame]:
        """Return `(cell, branch, low, high)` boxes of non-empty branches per level, root first."""
        corners = _bounding_box_corner(
            F.min, "low", self.dimensions
        ), _bounding_box_corner(F.max, "high", self.dimensions)
        boxes = []
        child_boxes = self.points.selectExpr("cell", "point AS low", "point AS high")
        for bits in reversed(self.levels):
            branches = child_boxes.groupBy(F.col("cell").alias("branch")).agg(*corners)
            child_boxes = materialize(
                branches.withColumn("cell", F.shiftright("branch", bits))
            )
            boxes.insert(0, child_boxes)
        return boxes

    def _search(self, probes: DataFrame, k: int) -> DataFrame:
        matches_field = "found array<struct<distance double, members array<bigint>>>"
        schema = f"node bigint, point array<double>, cell bigint, {matches_field}"
        return _cogroup_by_cell(
            self.points, probes, sum(self.levels), partial(_make_searcher, k=k), schema
        )

    def at_home(self, k: int) -> DataFrame:
        """Return `(node, point, cell, found)`: each point's k nearest neighbours in its cell."""
        return self._search(
            self.points.drop("members").withColumn("radius", F.lit(math.inf)), k
        )

    def visits(self, local_matches: DataFrame, k: int) -> DataFrame:
        """Return a probe for each other cell that could improve on a point's local matches."""
        radius = F.when(F.size("found") == k, F.array_max("found.distance")).otherwise(
            math.inf
        )
        probes = local_matches.select(
            "node", "point", radius.alias("radius"), F.col("cell").alias("home")
        ).withColumn("cell", F.lit(0).cast("bigint"))
        for level, boxes in enumerate(self._boxes()):
            bits = sum(self.levels[:level])
            probes = _cogroup_by_cell(
                boxes, probes, bits, _make_router, probes.schema.toNullable()
            )
        return probes.filter(F.col("cell") != F.col("home"))

    def candidates(self, k: int) -> DataFrame:
        """Return `(node, distance, members)` rows including each point's k nearest neighbours."""
        local_matches = materialize(self.at_home(k))
        cross_cell_matches = self._search(self.visits(local_matches, k), k)
        return local_matches.union(cross_cell_matches).select("node", F.inline("found"))


def nearest_neighbours(
    rows: DataFrame, key: str, k: int = 10, cell_points: int = 1024
) -> DataFrame:
    """Find the k nearest neighbours of each `(key, content, point)` row by Euclidean distance.

    Returns `(key, rank, neighbour, distance)`, ranked from 1. Keys must be unique integers.
    Rows with equal `content` are duplicates: they share one point and are not neighbours of each
    other, but each counts as a separate neighbour of other rows. A row with fewer than k
    candidates gets them all, and rows with nulls are dropped. Ties for the last ranks are broken
    arbitrarily but deterministically.
    """
    rows = rows.select(
        F.col(key).cast("bigint").alias("id"), "content", "point"
    ).dropna()
    rows = materialize(rows)
    # Keep at most k duplicates per point, since no neighbour list can hold more.
    points = materialize(
        top_rows_per_group(rows, ["content"], ["id"], k)
        .groupBy("content")
        .agg(
            F.min("id").alias("node"),
            F.min_by("point", "id").alias("point"),
            F.collect_list("id").alias("members"),
        )
    )
    candidates = _KDTree.build(points, cell_points).candidates(k)
    candidates = candidates.select(
        "node", F.explode("members").alias("neighbour"), "distance"
    )
    neighbour_lists = (
        top_rows_per_group(candidates, ["node"], ["distance", "neighbour"], k)
        .groupBy("node")
        .agg(F.collect_list(F.struct("rank", "neighbour", "distance")).alias("nearest"))
        .join(points.select("node", "content"), "node")
    )
    joined = Lookup.of(materialize(neighbour_lists), "content").join(
        rows.drop("point"), "inner"
    )
    return joined.select(F.col("id").alias(key), F.inline("nearest"))
