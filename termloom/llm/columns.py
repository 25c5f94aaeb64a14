"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_KEY = ("id_hash", "text_hash")
DIGEST = ("digest_high", "digest_low")


def document_key() -> list[Column]:
    """Return two non-null key columns that identify documents even if IDs are missing or reused."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def digest(*cols: Column | str) -> list[Column]:
    """Return a 128-bit hash as two columns. A 64-bit hash would collide over billions of values."""
    return [F.xxhash64(F.lit(name), *cols).alias(name) for name in DIGEST]


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which includes all those with a null ID."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
