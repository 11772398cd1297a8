"""Customer segment changes over time and across lookback windows.

Multiple snapshots or lookbacks are scored together as groups of one DataFrame, not sequentially.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.calendar import month_index
from cartpath.functions.clock import DAY, elapsed, month_of
from cartpath.functions.columns import (
    all_matches,
    first_match,
    zero_if_null,
    safe_divide,
)
from cartpath.functions.money import total
from cartpath.functions.segments import SEGMENTS, UNSCORED, segment_or_unscored
from cartpath.operators.rfm import (
    LOOKBACK_DAYS,
    filter_by_stage,
    aggregate_buyer_rfm,
    score_buyers,
    get_snapshot_time,
    filter_to_lookback,
)
from cartpath.plans.literals import constant
from cartpath.schemas import TIMESTAMP

PERIOD_DAYS = 90

Formula = Callable[[Column], Column]


def compare_lookbacks(
    events: DataFrame,
    lookbacks: Sequence[int] = (90, 180, 365, 730),
    baseline: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return segment sizes per lookback and how many customers keep their ``baseline`` segment."""
    all_lookbacks = sorted({*lookbacks, baseline})
    snapshot = get_snapshot_time(events)
    lookback = F.col("lookback_days")
    payments = filter_to_lookback(filter_by_stage(events), snapshot, max(all_lookbacks))
    payments_by_lookback = payments.withColumn(
        "lookback_days", F.explode(F.lit(all_lookbacks))
    )
    measures = aggregate_buyer_rfm(
        filter_to_lookback(payments_by_lookback, snapshot, lookback),
        snapshot,
        ["lookback_days"],
    )
    segment = F.col("Customer_Segment")
    # Each user has at most one row per lookback at this point.
    baseline_segment = F.max(F.when(lookback == baseline, segment)).over(
        Window.partitionBy("user_id")
    )
    return (
        score_buyers(measures, ["lookback_days"], few_groups=True)
        .withColumn("unchanged", segment == baseline_segment)
        .groupBy(lookback, segment)
        .agg(
            F.count("*").alias("customers"),
            total("Monetary").alias("monetary_inr"),
            F.count_if("unchanged").alias(f"same_as_{baseline}"),
        )
    )


def segment_migration(
    events: DataFrame,
    period_days: int = PERIOD_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count customer transitions between each pair of segments over the log's last period."""
    event_time = F.col("event_timestamp")
    is_now = F.col("is_now")
    current_snapshot = get_snapshot_time(events)
    before_cutoff = event_time < current_snapshot - (period_days + 1) * DAY
    prev_snapshot = get_snapshot_time(events.where(before_cutoff))

    snapshot_flags = all_matches([(before_cutoff, False), (F.lit(True), True)])
    snapshot = F.when(is_now, current_snapshot).otherwise(prev_snapshot)
    payments = filter_to_lookback(
        filter_by_stage(events), F.least(prev_snapshot, current_snapshot), lookback_days
    )
    exploded_df = filter_to_lookback(
        payments.withColumn("is_now", F.explode(snapshot_flags)),
        snapshot,
        lookback_days,
    )
    scored_df = score_buyers(
        aggregate_buyer_rfm(exploded_df, snapshot, ["is_now"]),
        ["is_now"],
        few_groups=True,
    )

    segment = F.col("Customer_Segment")
    spend = F.col("Monetary")
    origin_window = Window.partitionBy("from_segment")
    return (
        scored_df.groupBy("user_id")
        .agg(
            segment_or_unscored(F.max(F.when(~is_now, segment))).alias("from_segment"),
            segment_or_unscored(F.max(F.when(is_now, segment))).alias("to_segment"),
            F.sum(F.when(is_now, spend).otherwise(-spend)).alias("change"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"),
            total("change").alias("monetary_change_inr"),
        )
        .select(
            "from_segment",
            "to_segment",
            "customers",
            safe_divide("customers", F.sum("customers").over(origin_window)).alias(
                "move_share"
            ),
            "monetary_change_inr",
        )
    )


def segment_size_projection(migration: DataFrame, periods: int = 8) -> DataFrame:
    """Project current segment sizes forward as a Markov chain over the ``migration`` transitions.

    Assumes no new customers. ``Unscored`` is an absorbing state, as is any segment that was empty
    one period ago. There are at most 49 transitions, so they are collected into a single row and
    the periods are computed with an array fold.
    """
    states = F.lit([*SEGMENTS, UNSCORED])
    transitions = F.col("moves")
    outbound = F.col("exits")

    def sum_inflow(candidates: Column, state: Column, count_fn: Formula) -> Column:
        inbound = F.filter(candidates, lambda t: t["to_segment"] == state)
        return F.aggregate(inbound, F.lit(0.0), lambda acc, t: acc + count_fn(t))

    def build_size_map(size_fn: Formula) -> Column:
        return F.map_from_arrays(states, F.transform(states, size_fn))

    def get_initial_size(state: Column) -> Column:
        return zero_if_null(
            F.when(
                state != UNSCORED,
                sum_inflow(transitions, state, lambda t: t["customers"]),
            )
        )

    def append_next_period(history: Column, _: Column) -> Column:
        sizes = F.element_at(history, -1)

        def get_next_size(state: Column) -> Column:
            retained = F.when(
                ~F.array_contains(outbound["from_segment"], state), sizes[state]
            )
            inflow = sum_inflow(
                outbound, state, lambda t: sizes[t["from_segment"]] * t["move_share"]
            )
            return zero_if_null(retained) + inflow

        return F.array_append(history, build_size_map(get_next_size))

    transition = F.struct("from_segment", "to_segment", "customers", "move_share")
    history = F.aggregate(
        F.array_repeat(F.lit(0), periods),
        F.array(build_size_map(get_initial_size)),
        append_next_period,
    )
    return (
        migration.agg(F.sort_array(F.collect_list(transition)).alias("moves"))
        .withColumn(
            "exits", F.filter(transitions, lambda t: t["from_segment"] != UNSCORED)
        )
        .select(F.posexplode(history).alias("period_no", "holdings"))
        .select(
            "period_no",
            F.explode("holdings").alias("Customer_Segment", "expected_customers"),
        )
    )


def compute_monthly_segments(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each buyer's segment as of the start of each ``month``, using only prior payments.

    ``is_latest`` flags the last month in the log.
    """
    latest_month = constant(events, month_of(F.max("event_timestamp")))
    measures = _compute_monthly_rfm(events, latest_month, lookback_days)
    return score_buyers(measures, ["month"], few_groups=True).select(
        "user_id",
        "month",
        "Customer_Segment",
        (F.col("month") == latest_month).alias("is_latest"),
    )


def _compute_monthly_rfm(
    events: DataFrame, latest_month: Column, lookback_days: int
) -> DataFrame:
    """Compute the RFM measures as of the first day of each month up to ``latest_month``.

    A payment counts from the start of the next month until it leaves the lookback window. Payments
    are shuffled with that month range and exploded to one row per month only after the final
    repartition by user.
    """
    event_time = F.col("event_timestamp")
    month = F.col("month")
    month_range = {
        "since": F.add_months(month_of(event_time), 1),
        "until": F.least(month_of(event_time + lookback_days * DAY), latest_month),
    }
    payment_aggs = [
        total("cart_value_inr").alias("cart_value_inr"),
        F.max(event_time).alias("event_timestamp"),
    ]
    session_window = Window.partitionBy("user_id", "session_id").orderBy(*month_range)
    # If a session has overlapping month ranges, count it towards frequency only once per month.
    is_uncounted = F.col("counted_until").isNull() | (month > F.col("counted_until"))
    return (
        filter_by_stage(events)
        .withColumns(month_range)
        .where(F.col("user_id").isNotNull() & (F.col("since") <= F.col("until")))
        .groupBy("user_id", "session_id", *month_range)
        .agg(*payment_aggs)
        .withColumn("counted_until", F.lag("until").over(session_window))
        .groupBy("user_id", *month_range, "counted_until")
        .agg(*payment_aggs, F.count("session_id").alias("sessions"))
        .repartition("user_id")
        .withColumn(
            "month", F.explode(F.sequence(*month_range, F.expr("INTERVAL 1 MONTH")))
        )
        .groupBy(month, "user_id")
        .agg(
            F.sum(F.when(is_uncounted, F.col("sessions")).otherwise(0)).alias(
                "Frequency"
            ),
            total("cart_value_inr").alias("Monetary"),
            elapsed(F.max(event_time), month.cast(TIMESTAMP), DAY).alias("Recency"),
        )
    )


def segment_history(events: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Build an SCD Type 2 history: one row per customer and run of consecutive months in a segment.

    ``valid_to`` is null for current rows.
    """
    # Gaps and islands: month index minus row number is constant only across consecutive months.
    segment_window = Window.partitionBy("user_id", "Customer_Segment").orderBy("month")
    valid_to = F.when(~F.bool_or("is_latest"), F.add_months(F.max("month"), 1))
    return (
        compute_monthly_segments(events, lookback_days)
        .withColumn("run", month_index("month") - F.row_number().over(segment_window))
        .groupBy("user_id", "Customer_Segment", "run")
        .agg(F.min("month").alias("valid_from"), valid_to.alias("valid_to"))
        .select("user_id", "valid_from", "valid_to", "Customer_Segment")
    )


def diff_dimension(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added, removed or changed customers, with their rows as ``old`` and ``new`` structs."""
    return (
        old_df.select("user_id", F.struct("*").alias("old"))
        .join(new_df.select("user_id", F.struct("*").alias("new")), "user_id", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )


def apply_dimension_diff(old_df: DataFrame, diff_df: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes in ``diff_df`` to the dimension."""
    upserts = diff_df.where(F.col("new").isNotNull()).select("new.*")
    return old_df.join(diff_df, "user_id", "left_anti").unionByName(upserts)


def build_change_feed(diff_df: DataFrame) -> DataFrame:
    """Build the downstream change feed of inserts, deletes and score or segment updates."""
    old, new = F.col("old"), F.col("new")
    change_type = first_match(
        [(old.isNull(), "insert"), (new.isNull(), "delete")], "update"
    )
    same_score = old["RFM_Score"].eqNullSafe(new["RFM_Score"])
    same_segment = old["Customer_Segment"].eqNullSafe(new["Customer_Segment"])
    return diff_df.where(~(same_score & same_segment)).select(
        "user_id",
        change_type.alias("change_type"),
        old["RFM_Score"].alias("old_score"),
        new["RFM_Score"].alias("new_score"),
        old["Customer_Segment"].alias("old_segment"),
        new["Customer_Segment"].alias("new_segment"),
    )
