"""Idempotent writes that let an interrupted job resume.

Each write attempt uses its own directory and is committed by a completion marker file.
Nothing is renamed, overwritten or deleted, so an interrupted job leaves earlier output readable,
even on object stores. Concurrent writers to the same path are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from termloom.runtime import files
from termloom.runtime.partitioning import single_row_df

_COMPLETION_MARKER = "_COMPLETE"


def list_completed_attempts(
    spark: SparkSession, base_dir: str, within: str = ""
) -> list[str]:
    """List completed `write_once` attempts in `base_dir`, or in subdirectories matching `within`."""
    markers = files.find(spark, base_dir, f"{within}*/{_COMPLETION_MARKER}")
    return [marker.removesuffix(f"/{_COMPLETION_MARKER}") for marker in markers]


def write_once(
    spark: SparkSession, base_dir: str, write_fn: Callable[[str], None]
) -> str:
    """Return the completed attempt's path, calling `write_fn(path)` if `base_dir` has none."""
    if completed_attempts := list_completed_attempts(spark, base_dir):
        return completed_attempts[0]
    attempt_dir = f"{base_dir}/attempt={uuid.uuid4().hex}"
    write_fn(attempt_dir)
    files.touch(spark, f"{attempt_dir}/{_COMPLETION_MARKER}")
    return attempt_dir


def fingerprint_input(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that detects added, removed, moved or rewritten files under `path`.

    It is based on file paths, sizes and modification times. File contents are not read.
    """
    if not files.exists(spark, path):
        return "absent"
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    summary = listing.agg(F.count("*"), F.sum("length"), digest).first()
    return "{} files, {} bytes, digest {}".format(*summary)


def register_run_metadata(
    spark: SparkSession, base_dir: str, category: str, metadata: Mapping[str, object]
) -> None:
    """Store or validate a resumable run's `metadata`, such as job settings or input fingerprints.

    The first run stores it under `<base_dir>/<category>`. A later run with different metadata
    raises `ValueError`, since the completed stages would return stale results.
    """
    current_json = json.dumps(metadata, sort_keys=True)
    write_fn = single_row_df(spark).select(F.lit(current_json)).write.text
    (stored_json,) = spark.read.text(
        write_once(spark, f"{base_dir}/{category}", write_fn)
    ).first()
    stored = json.loads(stored_json)
    current = json.loads(current_json)
    if changed := sorted(
        key for key in stored | current if stored.get(key) != current.get(key)
    ):
        details = "; ".join(
            f"{key} was {stored.get(key)}, is {current.get(key)}" for key in changed
        )
        raise ValueError(
            f"{base_dir} was started with other {category} ({details}); use a new folder"
        )
