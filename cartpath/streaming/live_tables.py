"""Streaming jobs that accept arbitrarily late data and update a table after every micro-batch.

Their state is unbounded in time, so it is kept in Parquet tables instead of Spark's state store.
Writes to each table are idempotent per micro-batch. When a result is derived from a ledger of
earlier batches, the ledger is written last, so a retried batch reads the same state as before.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpath.functions.clock import DAY, date_of, elapsed, month_of
from cartpath.functions.columns import zero_if_null
from cartpath.functions.money import INR_PER_BRL, Rate, exchanged, total
from cartpath.operators.funnel import (
    funnel_counts,
    merge_stage_flags,
    session_stage_flags,
    with_conversion_pct,
)
from cartpath.operators.quality import earliest_deliveries, rejection_reason
from cartpath.operators.rfm import (
    LOOKBACK_DAYS,
    filter_by_stage,
    rfm_measures,
    get_snapshot_time,
    window_start,
    filter_to_lookback,
)
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import join_preserving_duplicates, null_safe_join, lookup_join
from cartpath.schemas import AMOUNT, EVENT_FACT
from cartpath.sources.warehouse import EVENT_FACT_TABLE, Warehouse
from cartpath.streaming.feed import Sink, is_heartbeat

EVENT_QUARANTINE_TABLE = "event_quarantine"
FUNNEL_TABLE = "funnel_by_day"
BUYER_METRICS_TABLE = "buyer_measures"
REVENUE_TABLE = "order_revenue"
PAYMENT_QUARANTINE_TABLE = "payment_quarantine"


def event_ingest(events: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Write each event's first valid delivery to the fact table and quarantine invalid rows."""
    return [
        sink.for_each_batch(
            EVENT_FACT_TABLE, events.where(~is_heartbeat()), ingest_events
        )
    ]


def ingest_events(warehouse: Warehouse, events: DataFrame, batch: int) -> None:
    """Apply one micro-batch of deliveries to the event fact and quarantine tables."""
    validated = events.withColumn("reason", rejection_reason())
    is_valid = F.col("reason").isNull()
    warehouse.batch_table(EVENT_QUARANTINE_TABLE).append(
        batch, validated.where(~is_valid)
    )
    valid = (
        validated.where(is_valid)
        .withColumn("cart_value_inr", zero_if_null("cart_value_inr").cast(AMOUNT))
        .select(*EVENT_FACT.names, "received_at")
    )
    fact_table = warehouse.batch_table(EVENT_FACT_TABLE, indexed=["event_id"])
    first_arrivals = valid.groupBy("event_id").agg(
        F.min("received_at").alias("arrived_at")
    )
    candidates = fact_table.read(valid.schema, near=valid).select(
        "event_id", "received_at"
    )
    existing = materialize(candidates.join(first_arrivals, "event_id"))
    is_earlier = F.col("received_at") < F.col("arrived_at")
    upserts = earliest_deliveries(valid).join(
        existing.where(is_earlier), "event_id", "left_anti"
    )
    # An existing row can only be replaced by one received at the same time or out of order.
    if existing.where(~is_earlier).isEmpty():
        fact_table.append(batch, upserts)
    else:
        fact_table.merge(batch, upserts, ["event_id"], earliest_deliveries)


def funnel_by_day(events: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Maintain the funnel by session start date; read it with :func:`read_funnel`."""
    return [
        sink.for_each_batch(FUNNEL_TABLE, events.where(~is_heartbeat()), revise_funnel)
    ]


def revise_funnel(warehouse: Warehouse, events: DataFrame, batch: int) -> None:
    """Retract the previous counts for the batch's sessions and add their updated counts.

    This handles both a payment that reverses a loss and an earlier event that changes a session's
    start date. Other sessions are neither re-aggregated nor rewritten.
    """
    # Partition null session ids separately, or they would widen the id range of every directory.
    is_sessionless = F.col("session_id").isNull()
    ledger = warehouse.batch_table(
        f"{FUNNEL_TABLE}_sessions", is_sessionless, ["session_id"]
    )
    funnel_table = warehouse.batch_table(FUNNEL_TABLE)
    incoming = materialize(session_stage_flags(events))
    previous = lookup_join(
        ledger.read(incoming.schema, near=incoming),
        incoming.select("session_id").distinct(),
        ["session_id"],
        "left_semi",
        match_nulls=True,
    )
    signed_flags = previous.withColumn("sign", F.explode(F.lit([-1, 1]))).unionByName(
        incoming.withColumn("sign", F.lit(1))
    )
    sessions = merge_stage_flags(signed_flags, ["sign"]).withColumn(
        "start_date", date_of("session_start")
    )
    deltas = funnel_counts(
        sessions, ["sign", "start_date"], F.count("*").alias("groups")
    )

    existing = funnel_table.read(deltas.drop("sign").schema)
    signed_sums = [
        F.sum(F.col(name) * F.col("sign")).cast(dtype).alias(name)
        for name, dtype in existing.drop("start_date").dtypes
    ]
    updated = (
        deltas.unionByName(existing.withColumn("sign", F.lit(1)))
        .groupBy("start_date")
        .agg(*signed_sums)
        .where(F.col("groups") > 0)
    )
    funnel_table.replace(batch, updated)
    ledger.append(batch, incoming)


def read_funnel(warehouse: Warehouse) -> DataFrame:
    """Return the live funnel as of the last completed batch."""
    return with_conversion_pct(warehouse.table(FUNNEL_TABLE).drop("groups"))


def buyer_measures(
    events: DataFrame, sink: Sink, lookback_days: int = LOOKBACK_DAYS
) -> list[StreamingQuery]:
    """Maintain RFM metrics per buyer; read them with :func:`read_buyer_measures`."""
    process_batch = partial(revise_buyer_measures, lookback_days=lookback_days)
    return [
        sink.for_each_batch(
            BUYER_METRICS_TABLE, events.where(~is_heartbeat()), process_batch
        )
    ]


def revise_buyer_measures(
    warehouse: Warehouse,
    events: DataFrame,
    batch: int,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Recompute metrics for buyers who paid in this batch or whose oldest payment has expired.

    Other buyers need no update because recency is computed at read time. The result depends on
    the ledger and clock tables including the current batch, so those two are written first.
    """
    event_ts = F.col("event_timestamp")
    ledger = warehouse.batch_table(
        f"{BUYER_METRICS_TABLE}_payments", indexed=["user_id"]
    )
    clock = warehouse.batch_table(f"{BUYER_METRICS_TABLE}_clock")
    buyer_table = warehouse.batch_table(
        BUYER_METRICS_TABLE, month_of("first_paid_at"), ["user_id"]
    )

    payments = filter_by_stage(events).dropna(subset=["user_id", "event_timestamp"])
    ledger.append(
        batch,
        payments.groupBy("user_id", "session_id", event_ts).agg(
            total("cart_value_inr").alias("cart_value_inr")
        ),
    )
    times = events.select(event_ts)
    clock.replace(
        batch,
        times.unionByName(clock.read(times.schema)).agg(
            F.max(event_ts).alias("event_timestamp")
        ),
    )

    snapshot = get_snapshot_time(clock.read())

    def compute_metrics(df: DataFrame) -> DataFrame:
        paid_at_aggs = F.min(event_ts).alias("first_paid_at"), F.max(event_ts).alias(
            "last_paid_at"
        )
        return (
            df.groupBy("user_id")
            .agg(*paid_at_aggs, *rfm_measures(snapshot))
            .drop("Recency")
        )

    existing = buyer_table.read(compute_metrics(ledger.read()).schema)
    expiring = existing.where(
        F.col("first_paid_at") < window_start(snapshot, lookback_days)
    )
    stale_ids = materialize(
        payments.select("user_id").union(expiring.select("user_id")).distinct()
    )
    recent_payments = filter_to_lookback(
        ledger.read(near=stale_ids), snapshot, lookback_days
    )
    recomputed = compute_metrics(
        lookup_join(recent_payments, stale_ids, ["user_id"], "left_semi")
    )
    buyer_table.merge(batch, recomputed, ["user_id"], replacing=stale_ids)


def read_buyer_measures(warehouse: Warehouse) -> DataFrame:
    """Return the RFM metrics of every active buyer as of the last completed batch."""
    snapshot = get_snapshot_time(warehouse.table(f"{BUYER_METRICS_TABLE}_clock"))
    recency = elapsed("last_paid_at", snapshot, DAY).alias("Recency")
    buyers = warehouse.table(BUYER_METRICS_TABLE)
    return buyers.select("user_id", "last_paid_at", recency, "Frequency", "Monetary")


def order_revenue(
    payments: DataFrame, sink: Sink, read_orders: Callable[[SparkSession], DataFrame]
) -> list[StreamingQuery]:
    """Aggregate payments by the date of their raw order; see :func:`read_order_revenue`.

    Orders are reloaded for every batch to pick up those placed while the stream is running.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, batch: int) -> None:
        process_payment_batch(warehouse, batch_df, batch, read_orders(warehouse.spark))

    return [sink.for_each_batch(REVENUE_TABLE, payments, process_batch)]


def process_payment_batch(
    warehouse: Warehouse, payments: DataFrame, batch: int, orders: DataFrame
) -> None:
    """Add one batch of payments to the revenue table; quarantine those with no matching order.

    An order is counted once per payment method, so a ledger tracks the pairs already seen.
    """
    ledger = warehouse.batch_table(f"{REVENUE_TABLE}_orders", indexed=["order_id"])
    revenue_table = warehouse.batch_table(REVENUE_TABLE)
    # A semi-join can broadcast a small batch; the outer join alone would shuffle all orders.
    paid_orders = orders.join(
        payments.select("order_id").distinct(), "order_id", "left_semi"
    )
    order_dates = paid_orders.groupBy("order_id").agg(
        date_of(F.min("order_purchase_timestamp")).alias("order_date"),
        F.lit(True).alias("known"),
    )
    # Stage the join result first, so a retried batch is unaffected by orders that arrived since.
    staging = warehouse.batch_table(f"{REVENUE_TABLE}_intake")
    staging.replace(
        batch, join_preserving_duplicates(payments, order_dates, ["order_id"], "left")
    )
    enriched = staging.read()
    unmatched = enriched.where(F.col("known").isNull()).select(*payments.columns)
    warehouse.batch_table(PAYMENT_QUARANTINE_TABLE).append(batch, unmatched)

    key_cols = ["order_id", "payment_type"]
    order_totals = (
        enriched.where("known")
        .groupBy(*key_cols, "order_date")
        .agg(
            F.count("*").alias("payment_rows"),
            total("payment_value").alias("amount_brl"),
        )
    )
    batch_keys = order_totals.select(*key_cols)
    candidates = ledger.read(batch_keys.schema, near=enriched.where("known"))
    seen_keys = null_safe_join(candidates, batch_keys, key_cols, "left_semi")
    order_deltas = (
        null_safe_join(
            order_totals, seen_keys.withColumn("seen", F.lit(True)), key_cols, "left"
        )
        .withColumn("order_count", F.col("seen").isNull().cast("long"))
        .drop("seen")
    )
    revenue_deltas = order_deltas.drop("order_id")
    revenue_table.replace(
        batch,
        revenue_deltas.unionByName(revenue_table.read(revenue_deltas.schema))
        .groupBy("order_date", "payment_type")
        .agg(
            F.sum("payment_rows").alias("payment_rows"),
            F.sum("order_count").alias("order_count"),
            total("amount_brl").alias("amount_brl"),
        ),
    )
    ledger.append(
        batch, order_deltas.where(F.col("order_count") == 1).select(*key_cols)
    )


def read_order_revenue(warehouse: Warehouse, rate: Rate = INR_PER_BRL) -> DataFrame:
    """Return revenue in INR by order date and payment method, as of the last completed batch."""
    revenue = warehouse.table(REVENUE_TABLE)
    return revenue.withColumn("amount_inr", exchanged("amount_brl", rate)).drop(
        "amount_brl"
    )
