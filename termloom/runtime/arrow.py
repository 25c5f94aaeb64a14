"""Vectorized NumPy operations on a DataFrame's Arrow record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Number of values a task processes at a time: 128 MB of doubles.
CELL_BUDGET = 1 << 24

# Number of partial-sum values packed into each shuffled row.
_CHUNK_CELLS = 1 << 13


def lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten arbitrarily nested lists into a one-dimensional NumPy array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    while pa.types.is_list(lists.type):
        lists = lists.flatten()
    return lists.to_numpy(zero_copy_only=False)


def to_list_array(
    items: np.ndarray | pa.Array, sizes: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.Array:
    """Split `items` into consecutive lists of the given sizes."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    lists = pa.ListArray.from_arrays(offsets, items)
    return (
        lists
        if null_mask is None
        else lists.take(pa.array(np.arange(len(sizes)), mask=null_mask))
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def split_batch(batch: pa.RecordBatch, cells: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose per-row `cells` sum to roughly `CELL_BUDGET`."""
    slice_ids = (np.cumsum(cells) - cells) // CELL_BUDGET
    _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
    for start, size in zip(starts, sizes):
        yield batch.slice(start, size)


def map_rows(
    table: DataFrame,
    keep: Sequence[str],
    added_schema: str,
    compute: Callable[[pa.RecordBatch], Sequence[np.ndarray | pa.Array]],
    cells: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Return the `keep` columns plus the columns from `compute`, declared in `added_schema`.

    `cells` returns the number of values needed to process each row, used to bound task memory.
    """
    schema = StructType(
        [*table.select(*keep).schema, *StructType.fromDDL(added_schema)]
    )
    names = schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, cells(batch)):
                yield pa.record_batch(
                    [*chunk.select(keep).columns, *compute(chunk)], names
                )

    return table.mapInArrow(map_partition, schema.toNullable())


def _chunk_to_batch(start: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "numbers": [numbers.tobytes()]})


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for start, chunk in zip(batch["start"].to_pylist(), batch["numbers"]):
            totals[start] = totals.get(start, 0.0) + np.frombuffer(chunk.as_py())
    for start, chunk in totals.items():
        yield _chunk_to_batch(start, chunk)


def sum_batches(
    table: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply `compute` to each batch and sum the resulting vectors of `size` doubles.

    Partial sums are shuffled in chunks, so the driver collects one vector regardless of task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(size)
        for batch in batches:
            partial_sum += compute(batch)
        for start in range(0, size, _CHUNK_CELLS):
            yield _chunk_to_batch(start, partial_sum[start : start + _CHUNK_CELLS])

    schema = "start bigint, numbers binary"
    total = np.zeros(size)
    chunks = (
        table.mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(_sum_chunks, schema)
    )
    for start, chunk in chunks.collect():
        total[start : start + _CHUNK_CELLS] = np.frombuffer(chunk)
    return total
