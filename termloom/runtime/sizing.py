"""Size checks that guard broadcasts and collects to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_SETTING = "spark.termloom.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# File inputs below the limit by this factor pass without running a job to measure their rows.
_FILE_HEADROOM = 64
_WORD_BYTES = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def _value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        n_bytes = sum(
            _value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        n_bytes = F.array_size(value).cast("bigint") * _WORD_BYTES
    elif isinstance(dtype, ArrayType):
        zero = F.lit(0).cast("bigint")
        n_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _value_bytes(x, dtype.elementType)
        )
    elif isinstance(dtype, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(n_bytes, F.lit(0)) + 2 * _WORD_BYTES


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of all rows in `df`."""
    return F.coalesce(F.sum(_value_bytes(F.struct("*"), df.schema)), F.lit(0))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the broadcast limit."""
    limit = broadcast_limit(df.sparkSession)
    if input_file_count(df) and estimated_bytes(df) * _FILE_HEADROOM < limit:
        return True
    return df.agg(total_bytes(df)).first()[0] < limit


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a model dimension, such as its classes. Raise above `max_rows`; never truncate."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows:,} {description}")
    return rows
