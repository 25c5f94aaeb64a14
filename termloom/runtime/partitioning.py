"""Partitioning for compute-heavy stages that cost far more per byte than a scan."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.runtime.sizing import estimated_bytes, input_file_count

# Sizes refer to compressed files. Text expands about 50x when converted to token counts.
_TEXT_TASK_BYTES = 8 << 20
_SCAN_TASK_BYTES = 32 << 20
_MAX_TASKS_PER_FILE = 128
_MAX_TASKS = 200_000


def shuffle_width(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition documents by `keys`, scaling the partition count with the input size.

    Shuffling the text once is much cheaper than shuffling its tokens, and every downstream
    aggregation, window or join on these keys reuses the partitioning.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Cap by file count: size estimates are inflated after joins and for sources without statistics.
    task_limit = max(shuffle_width(spark), _MAX_TASKS_PER_FILE * input_file_count(df))
    n_tasks = min(estimated_bytes(df) // _TEXT_TASK_BYTES + 1, task_limit, _MAX_TASKS)
    return df.repartition(cores * math.ceil(n_tasks / cores), *keys)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to split across all cores. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) >= cores * _SCAN_TASK_BYTES:
        return df
    return df.repartition(cores)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row, single-partition DataFrame for selecting literals."""
    return spark.range(0, 1, numPartitions=1)
