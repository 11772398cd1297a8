"""Inactivity-based sessionization of user events, for logs with unreliable session IDs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.clock import MICROSECOND, MINUTE, since_epoch
from cartpath.functions.stages import CART, PAYMENT, is_stage
from cartpath.plans.scratch import materialize
from cartpath.plans.sizing import task_count_for_table
from cartpath.plans.skew import find_hot_keys, is_hot_key, join_ignoring_duplicates

_VISIT_KEYS = ["user_id", "visit_no"]
_OUTCOME_COLUMNS = ["carted", "paid", "cart_value_inr"]


def sessionize_by_inactivity(
    events: DataFrame, timeout: timedelta = 30 * MINUTE
) -> DataFrame:
    """Group each user's events into visits, splitting on gaps longer than ``timeout``."""
    event_time = F.col("event_timestamp")
    activity = events.where(
        F.col("user_id").isNotNull() & event_time.isNotNull()
    ).select(
        "user_id",
        "event_id",
        "session_id",
        event_time.alias("started_at"),
        event_time.alias("ended_at"),
        is_stage(CART).alias("carted"),
        is_stage(PAYMENT).alias("paid"),
        "cart_value_inr",
    )
    tasks = task_count_for_table(events)
    hot_keys = find_hot_keys(activity, ["user_id"], tasks)
    is_skewed = is_hot_key(["user_id"], hot_keys)
    visits = _sessionize_regular_users(activity.where(~is_skewed), timeout, tasks)
    if hot_keys:
        visits = visits.unionByName(
            _sessionize_skewed_users(activity.where(is_skewed), timeout)
        )
    return visits.select(
        *_VISIT_KEYS,
        "started_at",
        "ended_at",
        "event_count",
        "source_sessions",
        *_OUTCOME_COLUMNS,
    )


def _interval_merge_aggs() -> list[Column]:
    """Return the aggregate expressions that merge activity intervals into one."""
    max_aggs = [F.max(name).alias(name) for name in ("ended_at", *_OUTCOME_COLUMNS)]
    return [F.min("started_at").alias("started_at"), *max_aggs]


def _with_visit_no(intervals: DataFrame, timeout: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    within_timeout = (
        F.col("started_at") <= F.lag("ended_at").over(user_window) + timeout
    )
    flagged = intervals.withColumn("opens", F.when(within_timeout, 0).otherwise(1))
    return flagged.withColumn("visit_no", F.sum("opens").over(user_window))


def _sessionize_regular_users(
    activity: DataFrame, timeout: timedelta, tasks: int
) -> DataFrame:
    """Sessionize users whose events fit in one task, using a single shuffle."""
    # Count sessions with dense_rank, since a second countDistinct would add a shuffle.
    visit_window = Window.partitionBy(*_VISIT_KEYS).orderBy(
        F.asc_nulls_last("session_id")
    )
    session_no = F.when(F.col("session_id").isNull(), 0).otherwise(
        F.dense_rank().over(visit_window)
    )
    return (
        _with_visit_no(activity.repartition(tasks, "user_id"), timeout)
        .withColumn("session_no", session_no.cast("long"))
        .groupBy(*_VISIT_KEYS)
        .agg(
            *_interval_merge_aggs(),
            F.countDistinct("event_id").alias("event_count"),
            F.max("session_no").alias("source_sessions"),
        )
    )


def _sessionize_skewed_users(activity: DataFrame, timeout: timedelta) -> DataFrame:
    """Sessionize skewed users (shared accounts), where even one visit may not fit in a task.

    Events are bucketed into time slots of length ``timeout``, so a slot never spans two visits.
    The window then runs over the slots, whose count per user is bounded by the time range rather
    than the event volume.
    """
    micros = since_epoch("started_at")
    slot_keys = ["user_id", "slot"]
    bucketed = activity.withColumn(
        "slot", micros - F.pmod(micros, F.lit(timeout // MICROSECOND))
    )
    slots = materialize(
        _with_visit_no(
            bucketed.groupBy(*slot_keys).agg(*_interval_merge_aggs()), timeout
        )
    )
    ids = bucketed.select(*slot_keys, "event_id", "session_id")
    counts = (
        join_ignoring_duplicates(ids, slots.select(*slot_keys, "visit_no"), slot_keys)
        .groupBy(*_VISIT_KEYS)
        .agg(
            F.countDistinct("event_id").alias("event_count"),
            F.countDistinct("session_id").alias("source_sessions"),
        )
    )
    return (
        slots.groupBy(*_VISIT_KEYS)
        .agg(*_interval_merge_aggs())
        .join(counts, _VISIT_KEYS)
    )
