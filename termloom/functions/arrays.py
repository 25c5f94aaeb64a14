"""Column expressions for numeric arrays with one element per class or topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so scores within this tolerance count as tied.
TIE_TOLERANCE = 1e-9


def array_argmax(scores: Column | str, tolerance: float = TIE_TOLERANCE) -> Column:
    """Return the 1-based index of the highest score, ignoring nulls. Ties use the lowest index."""
    threshold = F.array_repeat(F.array_max(scores) - tolerance, F.size(scores))
    position = F.array_position(
        F.zip_with(scores, threshold, lambda s, cutoff: s >= cutoff), True
    )
    return F.nullif(position, F.lit(0)).cast("int")


def dominant_topic(mixture: Column | str, tolerance: float = TIE_TOLERANCE) -> Column:
    """Return the 1-based index of the highest-weighted topic, or null for an all-zero mixture."""
    return F.when(F.array_max(mixture) > 0, array_argmax(mixture, tolerance))


def array_sum(values: Column | str) -> Column:
    """Return the sum of the array's elements as a double."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def elementwise_sum(column: str, width: int) -> Column:
    """Return an aggregate expression that sums arrays of length `width` element-wise.

    Uses `width` scalar sums to benefit from partial aggregation and code generation.
    """
    sums = ", ".join(
        f"coalesce(sum(`{column}`[{position}]), 0)" for position in range(width)
    )
    return F.expr(f"array({sums})") if width else F.array().cast("array<bigint>")


def softmax(scores: Column | str) -> Column:
    """Convert log scores to probabilities that sum to 1, avoiding underflow."""
    max_scores = F.array_repeat(F.array_max(scores), F.size(scores))
    exps = F.zip_with(
        scores, max_scores, lambda score, max_score: F.exp(score - max_score)
    )
    return F.zip_with(
        exps, F.array_repeat(array_sum(exps), F.size(scores)), lambda a, b: a / b
    )
