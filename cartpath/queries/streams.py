"""Queries that replay a stored table through a streaming job and return the final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartpath.plans.skew import get_salt_count
from cartpath.queries import sql_parts as sql
from cartpath.queries.rfm import RFM_BASE_SQL
from cartpath.queries.warehouse import VALID_EVENT_PREDICATE
from cartpath.sources.tables import read_events, read_table
from cartpath.sources.warehouse import EVENT_FACT_TABLE, Warehouse
from cartpath.streaming import live_tables, windows
from cartpath.streaming.feed import StreamJob
from cartpath.streaming.replay import replay

_ROWS_PER_STATE_PARTITION = 30_000

_ON_TIME = f"abs(epoch_us(event_timestamp) - epoch_us(received_at)) <= {sql.DAY_MICROS}"


def _replay_stream(
    spark: SparkSession, data_dir: str, job: StreamJob, close: bool = False
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    events = read_events(spark, data_dir)
    # The state store only lasts for this replay, so size it for the input rather than the cluster.
    num_partitions = min(
        events.count() // _ROWS_PER_STATE_PARTITION + 1, get_salt_count(spark)
    )
    replay(warehouse, events, job, close=close, state_partitions=num_partitions)
    return warehouse


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event fact after streaming ingestion, validated and deduplicated by event ID."""
    return _replay_stream(spark, data_dir, live_tables.event_ingest).table(
        EVENT_FACT_TABLE
    )


STREAM_EVENT_INGEST_SQL = f"""
SELECT DISTINCT ON (event_id) *
FROM (SELECT event_id, user_id, session_id, event_timestamp, event_type,
             coalesce(cart_value_inr, 0) AS cart_value_inr, received_at
      FROM user_events WHERE {VALID_EVENT_PREDICATE})
ORDER BY received_at, user_id, session_id, event_timestamp, event_type, cart_value_inr
"""


def stream_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics by session start date, updating them as sessions progress."""
    return live_tables.read_funnel(
        _replay_stream(spark, data_dir, live_tables.funnel_by_day)
    )


STREAM_FUNNEL_BY_DAY_SQL = sql.funnel(slices="session_start::DATE AS start_date,")


def stream_hourly_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics per funnel stage, excluding duplicate and late events."""
    warehouse = _replay_stream(spark, data_dir, windows.hourly_stages, close=True)
    return warehouse.table(windows.HOURLY_TABLE)


STREAM_HOURLY_STAGES_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS hour_start, event_type, count(*) AS event_count,
       count(DISTINCT session_id) AS sessions, {sql.total("cart_value_inr")} AS value_inr
FROM (SELECT DISTINCT event_id, session_id, event_timestamp, event_type, cart_value_inr
      FROM user_events WHERE {_ON_TIME} AND {sql.STAGE_NO} IS NOT NULL)
GROUP BY hour_start, event_type
"""


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unpaid carts that were inactive for more than 30 minutes."""
    warehouse = _replay_stream(spark, data_dir, windows.abandoned_carts, close=True)
    return warehouse.table(windows.ABANDONED_CARTS_TABLE)


STREAM_ABANDONED_CARTS_SQL = f"""
WITH gaps AS (
    SELECT *, lag(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_timestamp)
                  AS previous
    FROM user_events WHERE {_ON_TIME} AND session_id IS NOT NULL),
bursts AS (
    SELECT *, count(*) FILTER (event_timestamp > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY session_id ORDER BY event_timestamp) AS burst
    FROM gaps)
SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS last_activity_at,
       bool_or({sql.CHECKOUT}) AS reached_checkout, max(cart_value_inr) AS lost_value_inr
FROM bursts GROUP BY session_id, burst HAVING bool_or({sql.CART}) AND NOT bool_or({sql.PAYMENT})
"""


def stream_checkout_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each checkout to its payment, leaving the payment columns null on timeout."""
    warehouse = _replay_stream(spark, data_dir, windows.checkout_payments, close=True)
    return warehouse.table(windows.CHECKOUTS_TABLE)


STREAM_CHECKOUT_PAYMENTS_SQL = f"""
SELECT c.session_id, c.event_timestamp AS checkout_at, min(p.event_timestamp) AS paid_at,
       {sql.whole(sql.SECOND_MICROS, "checkout_at", "paid_at")} AS wait_seconds
FROM (FROM user_events WHERE {_ON_TIME} AND {sql.CHECKOUT} AND session_id IS NOT NULL) c
LEFT JOIN (FROM user_events WHERE {_ON_TIME} AND {sql.PAYMENT}) p ON p.session_id = c.session_id
     AND p.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL 30 MINUTE
GROUP BY c.session_id, c.event_timestamp
"""


def stream_rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary values at the end of the stream."""
    return live_tables.read_buyer_measures(
        _replay_stream(spark, data_dir, live_tables.buyer_measures)
    )


STREAM_RFM_MEASURES_SQL = f"""
SELECT user_id, last_paid_at, Recency, Frequency, Monetary
FROM ({RFM_BASE_SQL})
JOIN (SELECT user_id, max(event_timestamp) AS last_paid_at FROM user_events WHERE {sql.PAYMENT}
      GROUP BY user_id) USING (user_id)
"""


def stream_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed payments by order date and payment method, in INR."""
    warehouse = Warehouse.temporary(spark)
    read_orders = partial(read_table, data_dir=data_dir, name="raw_orders")
    job = partial(live_tables.order_revenue, read_orders=read_orders)
    replay(warehouse, read_table(spark, data_dir, "raw_payments"), job)
    return live_tables.read_order_revenue(warehouse)


STREAM_ORDER_REVENUE_SQL = f"""
SELECT order_date, payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS order_count,
       {sql.total("payment_value * 19")} AS amount_inr
FROM raw_payments
JOIN (SELECT order_id, min(order_purchase_timestamp)::DATE AS order_date
      FROM raw_orders GROUP BY ALL) USING (order_id)
GROUP BY order_date, payment_type
"""
