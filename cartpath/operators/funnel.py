"""The headline conversion funnel and related funnel breakdowns.

A stage counts when it occurs anywhere in a session. Event order and duplicates are deliberately
ignored, because shoppers return to browsing and trackers deliver duplicate events.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.functions.calendar import previous_month_window
from cartpath.functions.clock import DAY, date_of, month_of
from cartpath.functions.columns import first_match, explode_structs, safe_divide, record
from cartpath.functions.money import total
from cartpath.functions.stages import (
    CART,
    CHECKOUT,
    PAYMENT,
    PAYMENT_NO,
    STAGES,
    VIEW,
    Stages,
    is_stage,
    stage_number,
)
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import find_hot_keys, lookup_join
from cartpath.schemas import AMOUNT, TIMESTAMP

STAGE_FLAGS = (
    "visited_product",
    "added_to_cart",
    "initiated_checkout",
    "completed_payment",
)


def stage_flags(stage_col: str = "event_type", stages: Stages = STAGES) -> list[Column]:
    """Return one aggregate per stage: 1 if any row has that stage in ``stage_col``, else 0."""
    return [
        F.max(F.col(stage_col).eqNullSafe(stage).cast("int")).alias(flag)
        for flag, stage in zip(STAGE_FLAGS, stages)
    ]


def session_stage_flags(
    events: DataFrame, stages: Stages = STAGES, more: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate start time, 0/1 stage flags, max cart value and ``more`` per session and user."""
    return events.groupBy("session_id", "user_id").agg(
        F.min("event_timestamp").alias("session_start"),
        *stage_flags(stages=stages),
        F.max("cart_value_inr").alias("final_cart_value"),
        *more,
    )


def merge_stage_flags(
    flags: DataFrame, group_cols: Sequence[str] = (), more: Sequence[Column] = ()
) -> DataFrame:
    """Merge partially aggregated flag rows for each session, adding the aggregates in ``more``."""
    return flags.groupBy(*group_cols, "session_id", "user_id").agg(
        F.min("session_start").alias("session_start"),
        *(F.max(name).alias(name) for name in (*STAGE_FLAGS, "final_cart_value")),
        *more,
    )


def funnel_counts(
    flags: DataFrame, group_cols: Sequence[str] = (), *more: Column
) -> DataFrame:
    """Compute funnel counts and lost GMV, which are additive over disjoint sets of session ids.

    Each stage count requires only the preceding stage, not all earlier ones. ``paid_anyhow``
    counts payments with or without a checkout. Empty input yields zero sessions and nulls.
    ``more`` holds additional aggregates over the flag rows.
    """
    viewed, carted, checked_out, paid = map(F.col, STAGE_FLAGS)
    lost_gmv = total(F.when(carted > paid, F.col("final_cart_value")))
    return flags.groupBy(*group_cols).agg(
        F.countDistinct("session_id").alias("total_sessions"),
        F.sum(viewed).alias("product_view_sessions"),
        F.sum(viewed * carted).alias("cart_sessions"),
        F.sum(carted * checked_out).alias("checkout_sessions"),
        F.sum(checked_out * paid).alias("payment_sessions"),
        F.sum(paid).alias("paid_anyhow"),
        F.when(F.count("*") > 0, lost_gmv).alias("lost_cart_gmv_inr"),
        *more,
    )


def with_conversion_pct(counts: DataFrame) -> DataFrame:
    """Replace ``paid_anyhow`` with its percentage of viewed sessions, which can exceed 100."""
    conversion_pct = F.round(
        safe_divide(100 * F.col("paid_anyhow"), "product_view_sessions"), 2
    )
    return counts.withColumn("paid_anyhow", conversion_pct).withColumnRenamed(
        "paid_anyhow", "session_conversion_rate_pct"
    )


def funnel_summary(events: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Compute session counts per stage, the conversion rate and the value of abandoned carts."""
    return with_conversion_pct(funnel_counts(session_stage_flags(events, stages)))


def build_funnel_summary_sql() -> str:
    """Return :func:`funnel_summary` as Spark SQL over a ``fact_user_events`` table or view."""
    return (
        resources.files(__package__)
        .joinpath("funnel_summary.sql")
        .read_text(encoding="utf-8")
    )


def with_daily_sessions(
    log: DataFrame, user_col: str, time_col: str, type_col: str, value_col: str
) -> DataFrame:
    """Map a log without session ids to event fact columns, sessionizing by user and day."""
    user_id = F.col(user_col).cast("string")
    return log.select(
        user_id.alias("user_id"),
        F.concat(date_of(time_col).cast("string"), F.lit("/"), user_id).alias(
            "session_id"
        ),
        F.col(time_col).alias("event_timestamp"),
        F.col(type_col).alias("event_type"),
        F.col(value_col).try_cast(AMOUNT).alias("cart_value_inr"),
    )


def to_delivery_schema(log: DataFrame, stages: Stages) -> DataFrame:
    """Map ``event_id``, ``user_id``, ``ts``, ``event_type`` and ``value`` to the delivery schema.

    Events are sessionized by user and day, and the source ``stages`` map to the standard labels.
    Amounts are not cast, so values that would fail the cast remain distinguishable from nulls.
    """
    user_id = F.col("user_id").cast("string")
    event_time = F.col("ts").cast(TIMESTAMP)
    event_type = first_match(zip(map(is_stage, stages), STAGES), F.col("event_type"))
    return log.select(
        "event_id",
        user_id,
        F.concat(user_id, F.lit("_"), date_of(event_time).cast("string")).alias(
            "session_id"
        ),
        event_time.alias("event_timestamp"),
        event_type.alias("event_type"),
        F.col("value").alias("cart_value_inr"),
        event_time.alias("received_at"),
    )


def funnel_by_month(events: DataFrame) -> DataFrame:
    """Compute the funnel by session start month, with the month-over-month conversion change."""
    flags = session_stage_flags(events).withColumn(
        "start_month", month_of("session_start")
    )
    month = F.col("start_month")
    rate = F.col("session_conversion_rate_pct")
    previous_rate = F.max(rate).over(previous_month_window(month))
    rate_change = F.when(month.isNotNull(), F.round(rate - previous_rate, 2))
    monthly = with_conversion_pct(funnel_counts(flags, ["start_month"]))
    return monthly.withColumn("conversion_change_pts", rate_change)


def funnel_by_buyer_history(events: DataFrame) -> DataFrame:
    """Compute the funnel separately for ``returning``, ``new`` and ``anonymous`` shoppers.

    A session is returning if its user paid in a session that started before it.
    """
    flags = materialize(session_stage_flags(events))
    first_purchases = (
        flags.where(F.col("completed_payment") == 1)
        .groupBy("user_id")
        .agg(F.min("session_start").alias("first_purchase_at"))
    )
    segment = first_match(
        [
            (F.col("user_id").isNull(), "anonymous"),
            (F.col("first_purchase_at") < F.col("session_start"), "returning"),
        ],
        "new",
    )
    enriched = lookup_join(flags, first_purchases, ["user_id"], "left")
    return with_conversion_pct(
        funnel_counts(enriched.withColumn("shopper", segment), ["shopper"])
    )


def stage_leakage(events: DataFrame) -> DataFrame:
    """Compute drop-off per stage: sessions reaching it, and the count and value ending there."""
    max_stage = F.col("furthest")

    def build_stage_metrics(stage_no: int, stage: str) -> Column:
        return record(
            stage_no=stage_no,
            stage=stage,
            reached_sessions=F.count_if(max_stage >= stage_no),
            stopped_sessions=F.count_if(max_stage == stage_no),
            stopped_value_inr=total(F.when(max_stage == stage_no, F.col("cart_value"))),
        )

    drop_off = F.when(
        F.col("stage_no") < PAYMENT_NO,
        safe_divide("stopped_sessions", "reached_sessions"),
    )
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max(stage_number()).alias("furthest"),
            F.max("cart_value_inr").alias("cart_value"),
        )
        .select(
            explode_structs(
                [build_stage_metrics(i, stage) for i, stage in enumerate(STAGES)]
            )
        )
        .withColumn("drop_off_rate", drop_off)
    )


def ordered_user_funnel(
    events: DataFrame, conversion_window: timedelta = 7 * DAY
) -> DataFrame:
    """Find when users reached each stage in order, within ``conversion_window`` of the first view.

    Each stage uses a salted join against the users who reached the previous stage, followed by a
    min aggregation, so a shared account's events are never sorted or collected in one partition.
    """
    valid_events = events.where(
        F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    hot_keys = find_hot_keys(valid_events, ["user_id"])
    event_time = F.col("event_timestamp")

    reached = (
        valid_events.where(is_stage(VIEW))
        .groupBy("user_id")
        .agg(F.min(event_time).alias("viewed_at"))
    )
    stage_dfs = [reached]
    for stage, time_col in (
        (CART, "carted_at"),
        (CHECKOUT, "checkout_at"),
        (PAYMENT, "paid_at"),
    ):
        stage_events = (
            valid_events.where(is_stage(stage)).select("user_id", event_time).distinct()
        )
        reached = (
            lookup_join(stage_events, reached, ["user_id"], hot=hot_keys)
            .where(
                event_time.between(
                    F.col(reached.columns[-1]), F.col("viewed_at") + conversion_window
                )
            )
            .groupBy(*reached.columns)
            .agg(F.min(event_time).alias(time_col))
        )
        stage_dfs.append(reached)

    time_cols = reached.columns[1:]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_dfs)
        .groupBy("user_id")
        .agg(
            *(F.min(name).alias(name) for name in time_cols),
            F.count("*").cast("int").alias("stages_done"),
        )
    )
