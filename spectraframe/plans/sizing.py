"""Partition counts for range sorts, from the number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that each range partition should hold: about 100 MB of peaks.
TARGET_PARTITION_ROWS = 4_000_000


def range_partitions(df: DataFrame, target_rows: int = TARGET_PARTITION_ROWS) -> int:
    """Range partitions for sorting ``df``: enough for ``target_rows`` each, and at least
    one per core of the cluster (its default parallelism).

    Counts the rows, which reads only the columns that decide how many there are.
    """
    floor = max(1, df.sparkSession.sparkContext.defaultParallelism)
    return max(floor, -(-df.count() // target_rows))
