"""Pairwise comparison within buckets of any size, without materializing a row per pair.

Each member is on the `host` side of the comparison, the `guest` side, or both. Each side of a bucket
is split into chunks of bounded weight, and every (host chunk, guest chunk) pair forms one tile. A
typical bucket fits in a single tile, while a skewed bucket is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.staging import build_lookup
from termloom.runtime.arrow import values
from termloom.runtime.partitioning import shuffle_width

# Takes a batch of complete tiles and the row slice for each tile.
TileFunction = Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch]

_ROLES = ("host", "guest")


def _assign_tiles(members: DataFrame, weight: Column, capacity: int) -> DataFrame:
    totals = [F.sum(F.when(F.col(role), weight)) for role in _ROLES]
    hot_buckets = (
        members.groupBy("bucket")
        .agg(
            *(
                F.ceil(n / capacity).alias(f"{role}_chunks")
                for role, n in zip(_ROLES, totals)
            )
        )
        .filter(F.greatest("host_chunks", "guest_chunks") > 1)
    )
    n_host_chunks, n_guest_chunks = (
        F.coalesce(f"{role}_chunks", F.lit(1)) for role in _ROLES
    )
    host_chunk, guest_chunk = (
        F.pmod(F.xxhash64("node"), n) for n in (n_host_chunks, n_guest_chunks)
    )
    host_tiles = F.sequence(
        host_chunk * n_guest_chunks, (host_chunk + 1) * n_guest_chunks - 1
    )
    guest_tiles = F.sequence(
        guest_chunk, n_host_chunks * n_guest_chunks - 1, n_guest_chunks
    )
    tiles = F.array_union(
        F.when(F.col("host"), host_tiles).otherwise(F.array()),
        F.when(F.col("guest"), guest_tiles).otherwise(F.array()),
    )
    roles = {
        "host": F.col("host") & (F.floor(F.col("tile") / n_guest_chunks) == host_chunk),
        "guest": F.col("guest") & (F.col("tile") % n_guest_chunks == guest_chunk),
    }
    tiled = (
        build_lookup(hot_buckets, "bucket")
        .join(members)
        .withColumn("tile", F.explode(tiles))
    )
    return tiled.withColumns(roles).drop("host_chunks", "guest_chunks")


def map_tiles(
    members: DataFrame,
    weight: Column,
    capacity: int,
    compare: TileFunction,
    schema: str,
) -> DataFrame:
    """Apply `compare` to the tiles of `members` (bucket, node, host, guest and any payload).

    Each chunk has a total `weight` of about `capacity`. The `host` and `guest` flags are set per
    tile, so every host-guest pair in a bucket is compared exactly once.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            is_boundary = (np.diff(values(rows["bucket"])) != 0) | (
                np.diff(values(rows["tile"])) != 0
            )
            starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
            if starts[-1]:
                yield compare(
                    rows.slice(0, starts[-1]), list(map(slice, starts, starts[1:]))
                )
            pending = [rows.slice(starts[-1])]
        for rows in pending:
            yield compare(rows, [slice(0, len(rows))])

    return (
        _assign_tiles(members, weight, capacity)
        .repartition(shuffle_width(members.sparkSession), "bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(process_partition, schema)
    )
