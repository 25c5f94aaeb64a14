"""Class labels for a classifier. Their order defines the layout of all per-class arrays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from termloom.functions.arrays import array_argmax
from termloom.runtime.sizing import collect_bounded

MAX_CLASSES = 10_000


@dataclass(frozen=True)
class Classes:
    """Distinct labels of any orderable type, sorted ascending so ties resolve to the lowest."""

    labels: tuple
    label_type: DataType

    def __len__(self) -> int:
        return len(self.labels)

    def as_array(self) -> Column:
        return F.lit(list(self.labels)).cast(ArrayType(self.label_type))

    def index_of(self, label_col: str) -> Column:
        return (F.array_position(self.as_array(), F.col(label_col)) - 1).alias(
            "class_index"
        )

    def tally(self, value_expr: str = "1") -> Column:
        """Build an aggregate that sums `value_expr` by `class_index` into a per-class array."""
        sums = [
            f"sum(if(class_index = {index}, {value_expr}, 0))"
            for index in range(len(self))
        ]
        return F.expr(f"cast(array({', '.join(sums)}) as array<bigint>)")

    def winner(self, scores_col: str) -> tuple[Column, Column]:
        """Return the highest-scoring label and its score."""
        index = array_argmax(scores_col) - 1
        return F.get(self.as_array(), index), F.get(scores_col, index)


def read_classes(class_sizes: DataFrame) -> tuple[Classes, tuple[int, ...]]:
    """Collect (label, document count) rows and return the classes and their sizes."""
    rows = sorted(collect_bounded(class_sizes, MAX_CLASSES, "classes"))
    classes = Classes(tuple(label for label, _ in rows), class_sizes.schema[0].dataType)
    return classes, tuple(n for _, n in rows)
