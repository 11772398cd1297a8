"""Shuffle partition sizing that bounds the number of rows per task.

Spark takes the shuffle partition count from config and coalesces partitions by compressed size.
Event rows compress well, and each window or aggregation after a shuffle buffers its own copy, so a
partition that looks small can need 30x its size in memory. An explicit partition count passed to
``repartition`` is not coalesced.
"""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 200_000

# A plain sort buffers its rows only once, and larger tasks write fewer files.
SORTED_ROWS_PER_TASK = 1_000_000


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and averages at most ``ROWS_PER_TASK`` rows each."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def sort_task_count(spark: SparkSession, row_count: int) -> int:
    """Like :func:`task_count`, but for stages that only sort and write."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / SORTED_ROWS_PER_TASK),
    )


def task_count_for_table(rows: DataFrame) -> int:
    """Return the :func:`task_count` for a DataFrame, which should be cheap to count."""
    return task_count(rows.sparkSession, rows.count())
