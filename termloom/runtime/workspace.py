"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from termloom.runtime.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_shared_storage_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or on one machine else one in the warehouse."""
    sc = spark.sparkContext
    shared_dir = checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not shared_dir and sc.master.startswith("local"):
        shared_dir = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/termloom"
    if not (shared_dir := shared_dir or sc.getCheckpointDir()):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            checkpoint_dir or TemporaryFolder(spark, shared_dir, "checkpoints").path
        )
    return shared_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new shared storage path, valid until its `scratch_scope` or the application ends."""
    temp_dir = TemporaryFolder(spark, get_shared_storage_dir(spark), purpose)
    _scoped_folders.get([]).append(temp_dir)
    return f"{temp_dir.path}/output"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables staged inside this context on exit. Write any results before exiting."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def report_path(spark: SparkSession, purpose: str) -> str:
    """Return a new shared storage path for output that is retained for later inspection."""
    return f"{get_shared_storage_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that multiple passes do not recompute it."""
    get_shared_storage_dir(table.sparkSession)
    return table.checkpoint()


def _rebind_to_session(table: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session in the same application."""
    view = f"termloom_{uuid.uuid4().hex}"
    table.createGlobalTempView(view)
    try:
        database = session.conf.get("spark.sql.globalTempDatabase")
        return session.table(f"{database}.{view}").select("*")
    finally:
        session.catalog.dropGlobalTempView(view)


def materialize_clustered(table: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve `cluster_by` partitioning to avoid reshuffling on its keys.

    Checkpointing an adaptive plan loses its partitioning, so this runs in an isolated session with
    AQE disabled. The caller's session, which other threads may be using, is not modified.
    """
    spark = table.sparkSession
    isolated_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        "spark.sql.adaptive.enabled": "false",
    }.items():
        if isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    return _rebind_to_session(
        materialize(_rebind_to_session(table, isolated_session)), spark
    )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for iterative use. Unlike a checkpoint, this preserves its partitioning.

    Lineage is retained, so partitions on a lost executor are recomputed.
    """
    try:
        yield table.persist()
    finally:
        table.unpersist()


def write_and_read(table: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stage_as_parquet(table: DataFrame) -> DataFrame:
    """Like `materialize`, but use Parquet so that reads of wide tables get column pruning."""
    return write_and_read(table, scratch_path(table.sparkSession, "staged"))
