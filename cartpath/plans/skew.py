"""Salted joins that distribute a hot key, such as the shared guest account, across many tasks.

Adaptive query execution (AQE) splits a skewed join only when both inputs come directly from a
shuffle, which is not the case for a lookup table just aggregated on the join key. Instead, hot keys
are detected in one pass over a sample, using a top-k sketch sized by the partition count, and only
those keys are salted. The sketch affects only load balancing, never the join result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCHED_SHARE = 0.2
COPIES_PER_TASK = 100_000

# Salts are hash-partitioned, so several per partition are needed for an even distribution.
SALTS_PER_PARTITION = 4

# Sketch counters per potential hot key. The total is clamped to the sketch sizes Spark offers.
_COUNTERS_PER_HOT_KEY = 16
_SKETCH_SIZES = 10_000, 1_000_000

HotKeys = list[int]


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of splits needed to spread a hot key across all shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def find_hot_keys(df: DataFrame, key_cols: Sequence[str], tasks: int = 1) -> HotKeys:
    """Return hashes of the keys (including null) estimated to exceed half a shuffle partition.

    Pass ``tasks`` if the data may be shuffled into more partitions than the session default.
    """
    max_hot_keys = 2 * max(get_salt_count(df.sparkSession), tasks)
    sketch_size = sorted([*_SKETCH_SIZES, _COUNTERS_PER_HOT_KEY * max_hot_keys])[1]
    top_k = F.call_function(
        "approx_top_k", F.xxhash64(*key_cols), F.lit(max_hot_keys), F.lit(sketch_size)
    )
    [(row_count, key_counts)] = (
        df.sample(SKETCHED_SHARE, seed=0).agg(F.count("*"), top_k).collect()
    )
    return [
        key_hash
        for key_hash, count in key_counts
        if count > max(1, row_count / max_hot_keys)
    ]


def is_hot_key(key_cols: Sequence[str], hot: HotKeys) -> Column:
    """Return a non-null predicate that matches the keys detected by :func:`find_hot_keys`."""
    return F.xxhash64(*key_cols).isin(hot)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Rows with a hot key are salted by a hash of their content, so task retries are deterministic,
    and the matching lookup rows are replicated for every salt. Duplicate rows get the same salt:
    aggregate them first, or use :func:`join_ignoring_duplicates` or
    :func:`join_preserving_duplicates`.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` from a cheaper
    table with the same keys when ``df`` is expensive to compute twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    hot = find_hot_keys(df, on) if hot is None else hot
    join_keys = list(on)
    if hot:
        num_salts = SALTS_PER_PARTITION * get_salt_count(df.sparkSession)
        row_salt = F.pmod(F.hash(*df.columns), F.lit(num_salts))
        max_salt = F.when(is_hot_key(on, hot), num_salts - 1).otherwise(0)
        df = df.withColumn("_salt", F.when(is_hot_key(on, hot), row_salt).otherwise(0))
        lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
        join_keys.append("_salt")
    if match_nulls:
        return null_safe_join(df, lookup, join_keys, how).drop("_salt")
    return df.join(lookup, join_keys, how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from the left side."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_ignoring_duplicates(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` that may drop duplicate input rows.

    The input is deduplicated only if there are hot keys; otherwise that shuffle has no benefit.
    """
    hot = find_hot_keys(df, on) if hot is None else hot
    return lookup_join(df.distinct() if hot else df, lookup, on, how, hot=hot)


def join_preserving_duplicates(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` that preserves duplicate input rows.

    If there are hot keys, duplicates are collapsed into one row with a count before the join and
    expanded again afterwards.
    """
    hot = find_hot_keys(df, on) if hot is None else hot
    if not hot:
        return lookup_join(df, lookup, on, how, hot=hot)
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    joined = lookup_join(counted, lookup, on, how, hot=hot)
    return repeat_rows(joined, "_copies").drop("_copies", "copy_no")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    hot_left: HotKeys | None = None,
) -> DataFrame:
    """Inner join two DataFrames, either of which may contain duplicates or skewed keys."""
    hot_right = find_hot_keys(right, on)
    if not hot_right:
        return join_preserving_duplicates(left, right, on, hot=hot_left)
    is_hot = is_hot_key(on, hot_right)
    return join_preserving_duplicates(
        left, right.where(~is_hot), on, hot=hot_left
    ).unionByName(
        join_preserving_duplicates(
            right.where(is_hot), left.where(is_hot), on, hot=hot_right
        )
    )


def repeat_rows(
    df: DataFrame, count_col: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies in ``copy_no``.

    Counts must be positive. The first ``per_task`` copies are generated without a shuffle. The rest
    are repartitioned in batches, so that no single task has to generate a very large group.
    """
    count = F.col(count_col)

    def explode_batch(start: Column) -> Column:
        return F.explode(F.sequence(start, F.least(start + per_task - 1, count)))

    batch_starts = F.sequence(F.lit(per_task + 1), count, F.lit(per_task))
    overflow = (
        df.where(count > per_task)
        .withColumn("_first", F.explode(batch_starts))
        .repartition(get_salt_count(df.sparkSession), "_first", *df.columns)
        .select(*df.columns, explode_batch(F.col("_first")).alias("copy_no"))
    )
    return df.withColumn("copy_no", explode_batch(F.lit(1))).unionByName(overflow)
