"""Concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently to use otherwise idle cores, and return their results in order.

    The steps inherit the caller's scratch scope and job group, and are cancelled with that group.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        # Each call copies the job properties. Steps sharing a copy would mix up their query ids.
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
