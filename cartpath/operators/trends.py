"""Anomaly detection and rate/mix decomposition for conversion over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.functions.calendar import previous_days_window
from cartpath.functions.clock import date_of, month_of
from cartpath.functions.columns import (
    explode_structs,
    safe_divide,
    divide_or_zero,
    record,
)
from cartpath.functions.stages import PAYMENT, VIEW, has_stage, is_stage
from cartpath.operators.kpis import aggregate_session_facts
from cartpath.plans.scratch import materialize


def conversion_anomalies(
    events: DataFrame, baseline_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Flag daily conversion anomalies using a binomial z-score against a trailing baseline."""
    dated_events = events.where(F.col("event_timestamp").isNotNull()).withColumn(
        "event_date", date_of("event_timestamp")
    )
    has_session_id = F.col("session_id").isNotNull()
    daily_counts = (
        aggregate_session_facts(dated_events, ["event_date"])
        .groupBy("event_date")
        .agg(
            F.count_if(has_session_id & F.col("viewed")).alias("viewed_sessions"),
            F.count_if(has_session_id & F.col("paid")).alias("paid_sessions"),
        )
    )
    viewed = F.col("viewed_sessions")
    paid = F.col("paid_sessions")
    rate = F.col("baseline_rate")
    trailing_window = previous_days_window("event_date", baseline_days)
    baseline = safe_divide(
        F.sum(paid).over(trailing_window), F.sum(viewed).over(trailing_window)
    )
    variance = viewed * rate * (1 - rate)
    z_score = F.when(
        variance > 0, F.round((paid - viewed * rate) / F.sqrt(variance), 4)
    )
    return (
        daily_counts.withColumn("baseline_rate", baseline)
        .withColumn("z_score", z_score)
        .withColumn("is_anomaly", (F.abs("z_score") > z_threshold).eqNullSafe(True))
    )


def conversion_change_drivers(
    events: DataFrame, dimension: str = "device"
) -> DataFrame:
    """Decompose month-over-month conversion change into rate and mix effects per ``dimension``.

    Each session is attributed to the month and dimension value of its first view. Each effect is
    weighted by the mean of the two months, so a month's effects sum to its total change.
    """
    is_valid_view = is_stage(VIEW) & F.col("event_timestamp").isNotNull()
    view = record(
        at=F.col("event_timestamp"), on=F.coalesce(dimension, F.lit("unknown"))
    )
    monthly_counts = (
        events.where(
            F.col("session_id").isNotNull() & (is_valid_view | is_stage(PAYMENT))
        )
        .groupBy("session_id")
        .agg(
            F.min(F.when(is_valid_view, view)).alias("entry"),
            has_stage(PAYMENT).alias("paid"),
        )
        .where(F.col("entry").isNotNull())
        .groupBy(
            month_of("entry.at").alias("month"), F.col("entry.on").alias(dimension)
        )
        .agg(F.count("*").alias("visits"), F.count_if("paid").alias("payers"))
    )

    month = F.col("month")
    visits = F.col("visits")
    payers = F.col("payers")
    periods = [
        record(view_month=month, now=1),
        record(view_month=F.add_months(month, 1), now=0),
    ]
    is_current = F.col("now")
    is_previous = 1 - F.col("now")
    comparison_df = materialize(
        monthly_counts.select("*", explode_structs(periods))
        .groupBy("view_month", dimension)
        .agg(
            F.sum(visits * is_current).alias("sessions"),
            F.sum(payers * is_current).alias("paid_sessions"),
            F.sum(visits * is_previous).alias("sessions_before"),
            F.sum(payers * is_previous).alias("paid_before"),
        )
    )
    monthly_totals = (
        comparison_df.groupBy("view_month")
        .agg(
            F.sum("sessions").alias("all_now"),
            F.sum("sessions_before").alias("all_before"),
        )
        .where((F.col("all_now") > 0) & (F.col("all_before") > 0))
    )

    weight = safe_divide("sessions", "all_now")
    prev_weight = safe_divide("sessions_before", "all_before")
    rate = divide_or_zero("paid_sessions", "sessions")
    prev_rate = divide_or_zero("paid_before", "sessions_before")
    return comparison_df.join(F.broadcast(monthly_totals), "view_month").select(
        "view_month",
        dimension,
        "sessions",
        "paid_sessions",
        ((rate - prev_rate) * (weight + prev_weight) / 2).alias("rate_effect"),
        ((weight - prev_weight) * (rate + prev_rate) / 2).alias("mix_effect"),
    )
