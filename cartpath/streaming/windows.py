"""Streaming jobs over on-time rows that emit each result once, when it is final.

They require rows to arrive in ``received_at`` order and hold about two days of state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpath.functions.clock import MINUTE, SECOND, elapsed
from cartpath.functions.money import total
from cartpath.functions.stages import (
    CHECKOUT,
    PAYMENT,
    has_stage,
    is_any_stage,
    is_stage,
)
from cartpath.operators.carts import is_abandoned
from cartpath.plans.literals import constant
from cartpath.plans.successors import forward_asof_join
from cartpath.sources.warehouse import Warehouse
from cartpath.streaming.feed import (
    ON_TIME_TOLERANCE,
    Sink,
    from_event_time,
    is_heartbeat,
    is_on_time,
    apply_watermark,
)

HOURLY_TABLE = "hourly_stages"
EXCLUDED_EVENTS_TABLE = "events_set_aside"
ABANDONED_CARTS_TABLE = "abandoned_carts"
CHECKOUTS_TABLE = "checkout_payments"

INACTIVITY_TIMEOUT = 30 * MINUTE
PAYMENT_TIMEOUT = 30 * MINUTE


def hourly_stages(events: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Aggregate events, sessions and cart value by hour and stage.

    Rows that are not on time go to a separate table. Redeliveries are deduplicated by a windowed
    aggregation. Unlike ``dropDuplicates``, it combines duplicates before the shuffle and emits all
    rows for an hour in the same batch, so counting them needs no additional state.
    """
    dedup_keys = [
        "event_id",
        "session_id",
        "event_timestamp",
        "event_type",
        "cart_value_inr",
    ]
    deduplicated = (
        apply_watermark(events, is_any_stage())
        .groupBy(F.window("event_time", "1 hour"), *dedup_keys)
        .agg(F.bool_or(~is_heartbeat()).alias("is_event"))
    )
    return [
        sink.for_each_batch(
            HOURLY_TABLE, deduplicated, _write_hourly_aggregates, stateful=True
        ),
        sink.append_to(EXCLUDED_EVENTS_TABLE, events.where(~is_on_time())),
    ]


def _write_hourly_aggregates(
    warehouse: Warehouse, events: DataFrame, batch: int
) -> None:
    hourly_table = warehouse.batch_table(HOURLY_TABLE)
    if hourly_table.has(batch):
        # The streaming state only advances if the batch is consumed.
        events.count()
        return
    hourly_table.append(
        batch,
        events.where("is_event")
        .groupBy(from_event_time("window.start").alias("hour_start"), "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.countDistinct("session_id").alias("sessions"),
            total("cart_value_inr").alias("value_inr"),
        ),
    )


def abandoned_carts(events: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Detect session windows that added to a cart and then timed out without a payment."""
    session_window = F.session_window(
        "event_time", f"{INACTIVITY_TIMEOUT // SECOND} seconds"
    )
    # Session ids increase over time, so closed sessions would leave a long run of tombstones that
    # RocksDB scans on every lookup. A hash prefix spreads the open sessions among them.
    hash_prefix = F.xxhash64("session_id").alias("scatter")
    sessions = (
        apply_watermark(events, F.col("session_id").isNotNull())
        .groupBy(hash_prefix, "session_id", session_window)
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("last_activity_at"),
            has_stage(CHECKOUT).alias("reached_checkout"),
            F.max("cart_value_inr").alias("lost_value_inr"),
            is_abandoned().alias("abandoned"),
        )
    )
    abandoned = sessions.where("abandoned").drop(
        "abandoned", "scatter", "session_window"
    )
    return [sink.append_to(ABANDONED_CARTS_TABLE, abandoned, stateful=True)]


def checkout_payments(events: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Match each checkout to its session's first payment within the timeout, if any."""
    return [sink.for_each_batch(CHECKOUTS_TABLE, events, settle_checkouts)]


def settle_checkouts(warehouse: Warehouse, events: DataFrame, batch: int) -> None:
    """Write checkouts whose outcome is final and buffer the last day's rows for the next batch.

    Uses an as-of join because a stream-stream join would pair every checkout in a session with
    every payment in its time range.
    """
    event_ts = F.col("event_timestamp")
    incoming = events.where(
        is_on_time()
        & F.col("session_id").isNotNull()
        & (is_stage(CHECKOUT) | is_stage(PAYMENT))
    ).select("session_id", "event_type", event_ts)
    pending_table = warehouse.batch_table(f"{CHECKOUTS_TABLE}_waiting")
    buffered = pending_table.read(incoming.schema).unionByName(incoming)

    # No future on-time row can have an event timestamp earlier than this.
    watermark = constant(events, F.max("received_at") - ON_TIME_TOLERANCE)
    is_final = (event_ts + PAYMENT_TIMEOUT < watermark).eqNullSafe(True)

    checkouts = buffered.where(is_stage(CHECKOUT) & is_final).select(
        "session_id", event_ts.alias("checkout_at")
    )
    payments = buffered.where(is_stage(PAYMENT)).select("session_id", event_ts)
    checkout_at = F.col("checkout_at")
    next_payment_at = F.col("match.event_timestamp")
    paid_at = F.when(next_payment_at <= checkout_at + PAYMENT_TIMEOUT, next_payment_at)
    finalized = forward_asof_join(
        checkouts.distinct(), checkout_at, payments, "event_timestamp", ["session_id"]
    ).select(
        "session_id",
        checkout_at,
        paid_at.alias("paid_at"),
        elapsed(checkout_at, paid_at, SECOND).alias("wait_seconds"),
    )
    warehouse.batch_table(CHECKOUTS_TABLE).append(batch, finalized)
    pending_table.replace(batch, buffered.where(~is_final).distinct())
