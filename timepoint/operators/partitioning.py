"""Helpers for sizing, rebalancing and inspecting partitions."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Assumes narrow rows, for which each sort in a task takes a few dozen megabytes.
_ROWS_PER_TASK = 200_000


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for sorting that keeps the rows per task bounded as the input grows.

    Adaptive execution sizes partitions by compressed bytes, and never exceeds the session's shuffle
    partition count.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _ROWS_PER_TASK)
    )


def repartition_across_cores(rows: DataFrame, column: str) -> DataFrame:
    """Repartition to one partition per core, ahead of work that is expensive for the input size."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, column)


def count_rows_per_partition(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each non-empty Spark partition without shuffling the input rows."""
    partition_id = F.spark_partition_id().alias("partition_no")
    return rows.groupBy(partition_id).agg(F.count("*").alias("row_count"))
