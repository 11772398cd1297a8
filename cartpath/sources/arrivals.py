"""Split deliveries into batches by arrival time and identify unprocessed rows.

New rows are not assumed to have a later ``received_at`` than processed rows. Input may be partial,
out of order, replayed, or appended to since the previous run.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.functions.clock import (
    DAY,
    MICROSECOND,
    elapsed,
    from_epoch_micros,
    since_epoch,
)
from cartpath.plans.literals import constant
from cartpath.plans.scratch import materialize
from cartpath.plans.sizing import task_count_for_table
from cartpath.plans.skew import find_hot_keys, is_hot_key, repeat_rows
from cartpath.sources.batch_table import BatchTable

MIN_BATCHES = 3

# The batch count is increased if the average batch would exceed this many rows per core.
ROWS_PER_CORE = 2_000_000


@dataclass(frozen=True)
class Arrivals:
    """An epoch-microsecond range from ``first`` to ``last``, split into ``width``-sized batches."""

    first: int
    last: int
    width: int

    @classmethod
    def of(cls, deliveries: DataFrame, min_batches: int = MIN_BATCHES) -> "Arrivals":
        """Plan batches that cover the full ``received_at`` range of the deliveries."""
        if min_batches < 1:
            raise ValueError("at least one batch is needed")
        received_at = F.col("received_at")
        [(first, last, row_count, null_count)] = deliveries.agg(
            since_epoch(F.min(received_at)),
            since_epoch(F.max(received_at)),
            F.count("*"),
            F.count_if(received_at.isNull()),
        ).collect()
        if null_count:
            raise ValueError(
                f"{null_count} deliveries have no received_at and would be in no batch"
            )
        if not row_count:
            return cls(first=0, last=-1, width=1)
        num_cores = deliveries.sparkSession.sparkContext.defaultParallelism
        num_batches = max(
            min_batches, math.ceil(row_count / (num_cores * ROWS_PER_CORE))
        )
        return cls(first, last, (last - first) // num_batches + 1)

    def covers(self) -> Column:
        """Return a predicate that matches rows in any of the batches."""
        return _received_between(self.first, self.last)

    def batches(self) -> list[Column]:
        """Return one predicate per batch, oldest first, that can be pushed down to a scan."""
        starts = range(self.first, self.last + 1, self.width)
        return [
            _received_between(start, min(start + self.width - 1, self.last))
            for start in starts
        ]

    def batch_no(self) -> Column:
        """Return the zero-based batch index for a row within the covered range."""
        return elapsed(
            from_epoch_micros(self.first), "received_at", self.width * MICROSECOND
        )


def _received_between(first: int, last: int) -> Column:
    return F.col("received_at").between(
        from_epoch_micros(first), from_epoch_micros(last)
    )


def get_unprocessed_rows(
    processed_table: BatchTable, deliveries: DataFrame
) -> DataFrame:
    """Return input rows not yet in ``processed_table``, which is indexed by ``received_at``.

    Duplicates are counted: a row with three input copies and two stored copies is returned once.
    """
    if not processed_table.batches():
        return deliveries
    columns = deliveries.columns
    net_count = F.sum("_copies").alias("_copies")
    processed = processed_table.read(near=deliveries.select("received_at")).select(
        *columns
    )
    signed_rows = deliveries.withColumn("_copies", F.lit(1)).unionByName(
        processed.withColumn("_copies", F.lit(-1))
    )
    # Unlike ``exceptAll``, repartition first so that no single task aggregates an entire file.
    num_partitions = max(
        task_count_for_table(deliveries), task_count_for_table(processed)
    )
    if hot_keys := find_hot_keys(signed_rows, columns, num_partitions):
        is_hot = is_hot_key(columns, hot_keys)
        hot_counts = signed_rows.where(is_hot).groupBy(*columns).agg(net_count)
        signed_rows = signed_rows.where(~is_hot).unionByName(hot_counts)
    row_counts = (
        signed_rows.repartition(num_partitions, *columns)
        .groupBy(*columns)
        .agg(net_count)
    )
    unprocessed = row_counts.select(F.struct(*columns).alias("row"), "_copies").where(
        "_copies > 0"
    )
    return repeat_rows(materialize(unprocessed), "_copies").select("row.*")


def get_snapshot_days_ago(deliveries: DataFrame, days: int) -> DataFrame:
    """Return rows received more than ``days`` days before the latest ``received_at``."""
    cutoff = constant(deliveries, F.max("received_at") - days * DAY)
    return deliveries.where(F.col("received_at") < cutoff)
