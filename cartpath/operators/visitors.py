"""Identity resolution and bot detection for the event log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.functions.clock import MINUTE
from cartpath.functions.columns import explode_structs, record
from cartpath.plans.components import find_connected_components
from cartpath.plans.ordered import with_running_totals
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import join_ignoring_duplicates, lookup_join


def detect_bot_sessions(
    events: DataFrame, min_events: int = 30, window_size: timedelta = MINUTE
) -> DataFrame:
    """Find sessions with at least ``min_events`` distinct events within a sliding time window.

    Sessions with too few rows are filtered out first. Each remaining event emits +1 at its
    timestamp minus ``window_size`` and -1 at its timestamp. A running total of these deltas gives
    the event count of every window without a self-join.
    """
    valid_events = events.where(
        F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).select("session_id", "event_id", "user_id", "event_timestamp")
    candidates = (
        valid_events.groupBy("session_id")
        .count()
        .where(F.col("count") >= min_events)
        .drop("count")
    )

    event_time = F.col("time")
    deltas = (
        join_ignoring_duplicates(
            valid_events, materialize(candidates), ["session_id"], "left_semi"
        )
        .groupBy("session_id", "event_id")
        .agg(F.min("event_timestamp").alias("time"), F.min("user_id").alias("user_id"))
        .select(
            "session_id",
            "user_id",
            explode_structs(
                [
                    record(at=event_time - window_size, burst=1),
                    record(at=event_time, burst=-1),
                ]
            ),
        )
        .groupBy("session_id", "at")
        .agg(
            F.sum("burst").alias("burst"),
            F.count_if(F.col("burst") < 0).alias("events"),
            F.min("user_id").alias("user_id"),
        )
    )
    peak = F.min(record(shortfall=-F.col("burst_before"), at=F.col("at")))
    return (
        with_running_totals(deltas, ["at"], ["burst"], by=["session_id"])
        .where(F.col("events") > 0)
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.sum("events").alias("event_count"),
            F.max("burst_before").alias("peak_events"),
            peak["at"].alias("peak_at"),
        )
        .where(F.col("peak_events") >= min_events)
    )


def resolve_identity_groups(events: DataFrame) -> DataFrame:
    """Group user ids that are linked by shared sessions, directly or transitively.

    Edges connect each user in a session only to that session's smallest user id, not pairwise.
    """
    user_events = events.where(F.col("user_id").isNotNull())
    session_users = user_events.where(F.col("session_id").isNotNull()).select(
        "session_id", "user_id"
    )
    shared_sessions = materialize(
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("neighbour"), F.max("user_id").alias("largest"))
        .where(F.col("neighbour") < F.col("largest"))
        .drop("largest")
    )
    edges = (
        join_ignoring_duplicates(session_users, shared_sessions, ["session_id"])
        .select(F.col("user_id").alias("node"), "neighbour")
        .where(F.col("node") > F.col("neighbour"))
    )

    members = find_connected_components(edges).toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    linked_users = lookup_join(members, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("user_id", F.col("group_id"))
    )
    return (
        user_events.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
