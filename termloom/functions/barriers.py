"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column | str) -> Column:
    """Wrap `value` so that downstream filters and projections cannot inline it.

    Predicate pushdown duplicates the expression behind each column a filter references. Nothing
    is pushed through a generator, and a single-row generator has negligible overhead.
    """
    return F.explode(F.array(value))
