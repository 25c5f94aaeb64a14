"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termloom.plans import (
    bayes,
    features,
    files,
    profile,
    saved_topics,
    streams,
    tagging,
    text,
    topic_fitting,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    files,
    profile,
    text,
    features,
    topic_fitting,
    saved_topics,
    bayes,
    tagging,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
