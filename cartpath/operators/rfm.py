"""Recency, frequency and monetary value (RFM) scoring and segmentation of buyers.

Only payments count: someone who browsed yesterday but last paid a year ago is not recent.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.clock import DAY, elapsed, month_of
from cartpath.functions.columns import explode_structs, safe_divide, record
from cartpath.functions.money import total
from cartpath.functions.segments import assign_segment, rfm_code, threshold_score
from cartpath.functions.stages import PAYMENT, is_stage
from cartpath.operators.ranking import (
    ScoreSpec,
    compute_distribution,
    percentile,
    with_quantile_scores,
)
from cartpath.plans.literals import constant
from cartpath.plans.scratch import materialize
from cartpath.schemas import STORED_MONTH, TOTAL

LOOKBACK_DAYS = 365

_QUANTILE_SCORES = (
    ScoreSpec("R_Score", "Recency", ascending=False),
    ScoreSpec("M_Score", "Monetary"),
)


def get_snapshot_time(df: DataFrame, timestamp_col: str = "event_timestamp") -> Column:
    """Return the reference time for recency as a literal: one day after the latest timestamp."""
    return constant(df, F.max(timestamp_col) + DAY)


def window_start(
    snapshot: Column, lookback_days: Column | int = LOOKBACK_DAYS
) -> Column:
    """Return the inclusive start of the lookback window for a snapshot."""
    if isinstance(lookback_days, int) and lookback_days < 1:
        raise ValueError(f"the lookback must be at least one day, not {lookback_days}")
    return snapshot - F.lit(DAY) * lookback_days


def snapshot_window(events: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return a single row with the snapshot time and the start of its lookback window."""
    snapshot = F.max("event_timestamp") + DAY
    return events.agg(
        snapshot.alias("snapshot_at"),
        window_start(snapshot, lookback_days).alias("window_start"),
    )


def filter_to_lookback(
    events: DataFrame, snapshot: Column, lookback_days: Column | int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the events at or after the start of the lookback window."""
    start = window_start(snapshot, lookback_days)
    if STORED_MONTH in events.columns:
        events = events.where(F.col(STORED_MONTH) >= month_of(start))
    return events.where(F.col("event_timestamp") >= start)


def filter_by_stage(events: DataFrame, stage: str = PAYMENT) -> DataFrame:
    """Return the events of the given funnel stage."""
    return events.where(is_stage(stage))


def extract_scoring_events(events: DataFrame) -> DataFrame:
    """Reduce the log to its payments plus one row that preserves the latest timestamp.

    The result is much smaller and yields the same scores. Scoring scans its input twice, which is
    cheap for Parquet but means parsing text formats twice.
    """
    is_payment = is_stage(PAYMENT)
    key_cols = ("event_type", "user_id", "session_id")
    return (
        events.groupBy(
            *(F.when(is_payment, F.col(name)).alias(name) for name in key_cols),
            F.when(is_payment, F.col("event_timestamp")).alias("paid_at"),
        )
        .agg(
            F.max("event_timestamp").alias("event_timestamp"),
            total("cart_value_inr").alias("cart_value_inr"),
        )
        .drop("paid_at")
    )


def rfm_measures(snapshot: Column) -> list[Column]:
    """Return RFM aggregates: paying sessions, total spend and whole days since the last payment."""
    return [
        F.countDistinct("session_id").alias("Frequency"),
        total("cart_value_inr").alias("Monetary"),
        F.min(elapsed("event_timestamp", snapshot, DAY)).alias("Recency"),
    ]


def aggregate_buyer_rfm(
    payments: DataFrame, snapshot: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the RFM measures for each non-null user id within each ``by`` group."""
    user_payments = payments.where(F.col("user_id").isNotNull())
    return user_payments.groupBy(*by, "user_id").agg(*rfm_measures(snapshot))


def compute_rfm_base(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the RFM measures for every user who paid within the lookback window."""
    snapshot = get_snapshot_time(events)
    payments = filter_to_lookback(filter_by_stage(events), snapshot, lookback_days)
    return aggregate_buyer_rfm(payments, snapshot)


def score_buyers(
    measures: DataFrame, by: Sequence[str] = (), *, few_groups: bool = False
) -> DataFrame:
    """Add the RFM scores and segment, with separate quantile boundaries for each ``by`` group."""
    scored_df = with_quantile_scores(
        materialize(measures), _QUANTILE_SCORES, by=by, few_groups=few_groups
    ).withColumn("F_Score", threshold_score("Frequency"))
    return scored_df.select(
        *measures.columns,
        "R_Score",
        "F_Score",
        "M_Score",
        rfm_code("R_Score", "F_Score", "M_Score").alias("RFM_Score"),
        assign_segment("R_Score", "F_Score").alias("Customer_Segment"),
    )


def rfm_segments(events: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Build the customer dimension: RFM measures, scores and segment for every recent buyer."""
    return score_buyers(compute_rfm_base(events, lookback_days))


def rfm_from_orders(
    orders: DataFrame, by: Sequence[str] = (), lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Segment buyers directly from their orders, separately within each ``by`` group."""
    snapshot = get_snapshot_time(orders, "order_timestamp")
    measures = (
        orders.where(F.col("user_id").isNotNull())
        .where(F.col("order_timestamp") >= window_start(snapshot, lookback_days))
        .groupBy(*by, "user_id")
        .agg(
            F.count("*").alias("Frequency"),
            total("transaction_amount_inr").alias("Monetary"),
            elapsed(F.max("order_timestamp"), snapshot, DAY).alias("Recency"),
        )
    )
    return score_buyers(measures, by)


def segment_counts(customers: DataFrame) -> DataFrame:
    """Count customers per segment, largest first. Empty segments are omitted."""
    counts = customers.groupBy("Customer_Segment").agg(F.count("*").alias("customers"))
    return counts.orderBy(F.desc("customers"), "Customer_Segment")


def score_ranges(customers: DataFrame) -> DataFrame:
    """Return the customer count and the minimum and maximum value for each measure and score."""
    scores = [
        record(
            measure=name, score=F.col(f"{name[0]}_Score"), value=F.col(name).cast(TOTAL)
        )
        for name in ("Recency", "Frequency", "Monetary")
    ]
    return (
        customers.select(explode_structs(scores))
        .groupBy("measure", "score")
        .agg(
            F.count("*").alias("customers"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def segment_profile(customers: DataFrame) -> DataFrame:
    """Summarize each segment's size, total and exact median spend, and mean recency and frequency."""
    medians = (
        compute_distribution(customers, "Monetary", ["Customer_Segment"])
        .groupBy("Customer_Segment")
        .agg(percentile("Monetary", Fraction(1, 2)).alias("median_monetary_inr"))
    )
    segment_stats = customers.groupBy("Customer_Segment").agg(
        F.count("*").alias("customers"),
        total("Monetary").alias("monetary_inr"),
        F.avg("Recency").alias("mean_recency"),
        F.avg("Frequency").alias("mean_frequency"),
    )
    global_window = Window.partitionBy()  # At most six rows, one per segment.
    size_window = global_window.orderBy(F.desc("customers"), "Customer_Segment")
    return (
        segment_stats.join(F.broadcast(medians), "Customer_Segment")
        .select(
            "Customer_Segment",
            "customers",
            F.row_number().over(size_window).alias("size_rank"),
            safe_divide("customers", F.sum("customers").over(global_window)).alias(
                "customer_share"
            ),
            "monetary_inr",
            safe_divide(
                "monetary_inr", F.sum("monetary_inr").over(global_window)
            ).alias("monetary_share"),
            "mean_recency",
            "mean_frequency",
            "median_monetary_inr",
        )
        .orderBy("size_rank")
    )
