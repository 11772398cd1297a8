"""Next-row lookups and as-of joins for skewed data, where one group may hold a third of all rows.

A window function processes each group in one task. Here oversized groups are detected by sampling
and divided into ordered splits at sampled rows. The window runs within each split, and one row per
split passes values across the boundary. Sampling affects only load balancing; results are exact.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartpath.plans.literals import to_lossless_json, json_literal
from cartpath.plans.scratch import materialize
from cartpath.plans.sizing import task_count
from cartpath.plans.skew import get_salt_count, repeat_rows

SPLITS_PER_PARTITION = 4
SAMPLES_PER_SPLIT = 16


class HotGroupSplitPoints:
    """Split points for oversized groups, sorted by ``order_by`` (ascending, nulls first).

    ``keys`` is a literal array of the row keys at which a new split starts. It is empty if no group
    is hot, and has at most a few entries per shuffle partition or per task (see ``tasks``).
    ``has_hot_row`` is true if the duplicates of a single row would fill an entire split.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str], order_by: Sequence[str]):
        self.row_key = F.struct(*by, *order_by)
        rows = rows.select(*by, *order_by)
        row_count = max(rows.count(), 1)
        self.tasks = task_count(rows.sparkSession, row_count)
        target_splits = SPLITS_PER_PARTITION * max(
            get_salt_count(rows.sparkSession), self.tasks
        )
        sample_size = min(row_count, target_splits * SAMPLES_PER_SPLIT)
        stride = math.ceil(sample_size / target_splits)
        sorted_keys = F.sort_array(F.collect_list(self.row_key))
        candidate_keys = F.filter(sorted_keys, lambda _, i: i % stride == 0)
        group_key_pairs = F.transform(
            candidate_keys,
            lambda key: F.array(
                to_lossless_json(key.dropFields(*order_by)), to_lossless_json(key)
            ),
        )
        [[candidates]] = (
            rows.sample(sample_size / row_count, seed=0).agg(group_key_pairs).collect()
        )

        group_counts = Counter(group for group, _ in candidates)
        split_points = Counter(
            key for group, key in candidates if group_counts[group] > 1
        )
        self.count = len(split_points)
        self.has_hot_row = split_points.total() > self.count
        self.keys = json_literal(f"[{','.join(split_points)}]", ArrayType(rows.schema))

    def with_piece(self, rows: DataFrame) -> DataFrame:
        """Add ``piece``, the number of split points at or before each row, using binary search.

        Each search step is a separate projection so that it benefits from codegen. A single
        ``aggregate`` over the steps would be interpreted and several times slower.
        """
        split_index = F.col("piece")
        rows = rows.withColumns({"_row_key": self.row_key, "piece": F.lit(0)})
        for bit in reversed(range(self.count.bit_length())):
            can_advance = F.get(self.keys, split_index + (2**bit - 1)) <= F.col(
                "_row_key"
            )
            rows = rows.withColumn(
                "piece", split_index + F.when(can_advance, 2**bit).otherwise(0)
            )
        return rows.drop("_row_key")


def with_next_row(
    rows: DataFrame, by: str, order_by: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Return each row's ``by`` and ``order_by`` columns along with the next row in its group.

    Adds ``next``, a struct of the next row's columns (null for a group's last row), and ``piece``,
    a split index that follows the sort order. Pre-aggregating on ``by`` and ``piece`` keeps a hot
    group distributed and normally needs no extra shuffle. ``rows`` is evaluated more than once and
    must be deterministic. By default, ``tasks`` is derived from the row count.
    """
    splits = HotGroupSplitPoints(rows, [by], order_by)

    def repartition_by_split(df: DataFrame) -> DataFrame:
        partition_cols = [by, "piece"] if splits.count else [by]
        return splits.with_piece(df).repartition(tasks or splits.tasks, *partition_cols)

    next_in_split = F.lead(splits.row_key).over(
        Window.partitionBy(by, "piece").orderBy(*order_by)
    )
    # Split points are actual rows, so the last row of a split is followed by the next split point.
    boundary = F.get(splits.keys, F.col("piece"))
    next_row = F.coalesce(
        next_in_split, F.when(boundary[by].eqNullSafe(F.col(by)), boundary)
    )
    if not splits.has_hot_row:
        return repartition_by_split(rows.select(by, *order_by)).withColumn(
            "next", next_row
        )

    counted = repartition_by_split(rows.groupBy(by, *order_by).count()).withColumn(
        "next", next_row
    )
    next_duplicate = F.when(F.col("copy_no") < F.col("count"), splits.row_key)
    expanded = repeat_rows(counted, "count").withColumn(
        "next", F.coalesce(next_duplicate, "next")
    )
    return expanded.drop("count", "copy_no")


def forward_asof_join(
    rows: DataFrame,
    start_time: Column,
    candidates: DataFrame,
    time_col: str,
    on: Sequence[str],
) -> DataFrame:
    """Perform a forward as-of join without building a per-key Cartesian product.

    Adds a ``match`` struct to ``rows``, which must be distinct. It holds the candidate with the
    same ``on`` keys (null-safe) and the earliest ``time_col`` at or after ``start_time``, or null
    if there is none. Ties are broken by the remaining columns in ascending order. Neither
    timestamp may be null.
    """
    value_cols = [name for name in candidates.columns if name not in (*on, time_col)]
    right = candidates.groupBy(*on, F.col(time_col).alias("_at")).agg(
        F.lit(True).alias("_is_offer"),
        F.min(F.struct(time_col, *value_cols)).alias("match"),
    )
    left = rows.withColumns(
        {
            "_at": start_time,
            "_is_offer": F.lit(False),
            "_tie": F.xxhash64(*rows.columns),
        }
    )
    timeline = materialize(left.unionByName(right, allowMissingColumns=True))
    splits = HotGroupSplitPoints(timeline, on, ["_at", "_is_offer", "_tie"])
    timeline = splits.with_piece(timeline)

    lookahead_window = (
        Window.partitionBy(*on, "piece")
        .orderBy(F.desc("_at"), F.desc("_is_offer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = F.last("match", ignorenulls=True).over(lookahead_window)
    if splits.count:
        join_key = F.struct(*on)
        candidate = F.when(F.col("_is_offer"), F.struct(join_key.alias("key"), "match"))
        later_splits = Window.orderBy(F.desc("piece")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        fallback_matches = (
            timeline.groupBy("piece")
            .agg(F.min(candidate).alias("first"))
            .select("piece", F.min("first").over(later_splits).alias("_beyond"))
        )
        timeline = timeline.join(F.broadcast(fallback_matches), "piece")
        nearest = F.coalesce(
            nearest, F.when(F.col("_beyond.key") == join_key, F.col("_beyond.match"))
        )

    result = timeline.withColumn("match", nearest).where(~F.col("_is_offer"))
    return result.select(*rows.columns, "match")
