"""Running totals and row numbers over groups or whole tables that are too large for one task.

Rows are range-partitioned and materialized with their partition ID, which fixes the boundaries for
later passes. Each partition is processed independently and offset by the total of those before it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.columns import zero_if_null
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import null_safe_join

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive running total and a group total for each of ``value_cols``.

    The new columns are ``<col>_before`` and ``<col>_overall``. ``order_by`` must uniquely identify
    a row within its group. If ``by`` is empty, the whole table is one group.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    local_window = Window.partitionBy("_range", *by)
    preceding_window = local_window.orderBy(*order_by).rowsBetween(
        *_PRECEDING_ROWS_FRAME
    )
    full_window = local_window.orderBy(*order_by).rowsBetween(*_UNBOUNDED_FRAME)

    def running_total(name: str) -> Column:
        return zero_if_null(f"_{name}_carried") + zero_if_null(
            F.sum(name).over(preceding_window)
        )

    def group_total(name: str) -> Column:
        return F.coalesce(f"_{name}_overall", F.sum(name).over(full_window))

    # Use one task per range; hash partitioning would give some tasks several and others none.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = partitioned.repartitionById(num_partitions, "_range")
    offsets = F.broadcast(_compute_partition_offsets(partitioned, value_cols, by))
    return null_safe_join(repartitioned, offsets, ["_range", *by], "left").select(
        *df.columns,
        *(running_total(name).alias(f"{name}_before") for name in value_cols),
        *(group_total(name).alias(f"{name}_overall") for name in value_cols),
    )


def _compute_partition_offsets(
    partitioned: DataFrame, value_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets and group totals for groups that span multiple partitions.

    Only the first and last group of a range partition can cross its boundaries, so the result has
    at most two rows per partition, regardless of the number of groups.
    """
    window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = window.rowsBetween(*_PRECEDING_ROWS_FRAME)
    full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
    return (
        partitioned.groupBy("_range", *by)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            "_range",
            *by,
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_carried")
                for name in value_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"_{name}_overall")
                for name in value_cols
            ),
            F.count("*").over(full_window).alias("_pieces"),
        )
        .where(F.col("_pieces") > 1)
    )


def range_partition_and_sort(
    df: DataFrame,
    order_by: Sequence[str],
    tasks: int | None = None,
    *,
    numbered_to: int = 0,
) -> DataFrame:
    """Sort rows into ``tasks`` range partitions, or let Spark choose the count if it is omitted.

    Spark scans the input an extra time to sample range boundaries. To skip that scan when the first
    ``order_by`` column is a row number from 1 to N, pass both ``tasks`` and ``numbered_to=N``.
    """
    if tasks and numbered_to:
        partition_id = F.floor(
            (F.col(order_by[0]) - 1) / math.ceil(numbered_to / tasks)
        )
        partitioned = df.repartitionById(tasks, partition_id.cast("int"))
    elif tasks:
        partitioned = df.repartitionByRange(tasks, *order_by)
    else:
        partitioned = df.repartitionByRange(*order_by)
    return partitioned.sortWithinPartitions(*order_by)


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    first: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, using a single sort."""
    # These IDs are consecutive within a partition, so each partition only needs an offset.
    id_cols = {
        "_range": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    partitioned = materialize(
        range_partition_and_sort(df, order_by, tasks).withColumns(id_cols)
    )
    preceding_window = Window.orderBy("_range").rowsBetween(*_PRECEDING_ROWS_FRAME)
    offset = (
        first + zero_if_null(F.sum("rows").over(preceding_window)) - F.col("lowest")
    )
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.min("_counter").alias("lowest"))
        .coalesce(1)
        .select("_range", offset.alias("_shift"))
    )
    return partitioned.join(F.broadcast(partition_offsets), "_range").select(
        *df.columns, (F.col("_counter") + F.col("_shift")).alias(name)
    )
