"""Helpers for processing text with NumPy in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termloom.runtime.arrow import map_rows, split_batch

# Working memory per byte of text, in array cells. Caps a batch at about 4 MB, or one longer text.
_CELLS_PER_BYTE = 4


def _estimate_cells(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        * _CELLS_PER_BYTE
    )


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the string or binary data in `column` fits the batch size limit."""
    for batch in batches:
        yield from split_batch(batch, _estimate_cells(batch[column]))


def map_texts(
    df: DataFrame,
    keep_cols: Sequence[str],
    added_schema: str,
    compute: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
) -> DataFrame:
    """Return `keep_cols` plus the `added_schema` columns that `compute` derives from `text`."""
    return map_rows(
        df,
        keep_cols,
        added_schema,
        lambda batch: compute(batch["text"]),
        lambda batch: _estimate_cells(batch["text"]),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, plus the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate string or binary values into `(data, offsets)`, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the given byte offsets without copying it. Inverse of `concat_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
