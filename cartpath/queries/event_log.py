"""Queries for each step of the second store's event log backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.operators import event_log
from cartpath.queries import sql_parts as sql
from cartpath.queries.orders import ORDER_SPAN_SQL
from cartpath.sources.tables import read_table


def _read_store_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, data_dir, "store_orders")
    return orders, read_table(spark, data_dir, "unpaid_sessions")


def orders_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each store order to a paid session."""
    return event_log.orders_to_sessions(read_table(spark, data_dir, "store_orders"))


ORDERS_TO_SESSIONS_SQL = """
SELECT order_id AS session_id, user_id, order_timestamp AS base_ts,
       transaction_amount_inr AS cart_value, 3 AS reach_stage, false AS non_linear
FROM store_orders
"""


def combine_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the store's paid and unpaid session summaries."""
    unpaid_sessions = read_table(spark, data_dir, "unpaid_sessions")
    return event_log.combine_sessions(
        orders_to_sessions(spark, data_dir), unpaid_sessions
    )


COMBINE_SESSIONS_SQL = f"""
{ORDERS_TO_SESSIONS_SQL}
UNION ALL
SELECT session_id, user_id, base_ts, if(reach_stage = 0, 0, cart_value), reach_stage,
       reach_stage = 2 AND non_linear IS TRUE
FROM unpaid_sessions WHERE reach_stage IN (0, 1, 2)
"""

_ROUTE = f"""
if(non_linear AND reach_stage >= 2,
   list_select({sql.STAGE_LABELS}, [1, 2, 1, 3, 4])[:reach_stage + 2],
   {sql.STAGE_LABELS}[:reach_stage + 1])
"""


def expand_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode unpaid sessions into timestamped events using their browsing loops and time gaps."""
    unpaid_sessions = read_table(spark, data_dir, "unpaid_sessions")
    return event_log.expand_sessions(unpaid_sessions, F.col("gap_minutes"))


EXPAND_SESSIONS_SQL = f"""
SELECT session_id, step::INT AS step, user_id,
       base_ts + to_minutes(sum(CASE WHEN step = 0 THEN 0
                                     WHEN gap_minutes[step] >= 0 THEN gap_minutes[step] ELSE 1 END)
                            OVER (PARTITION BY session_id ORDER BY step)::BIGINT)
           AS event_timestamp,
       event_type, if(reach_stage = 0, 0, cart_value) AS cart_value_inr
FROM (SELECT *, unnest(route) AS event_type, generate_subscripts(route, 1) - 1 AS step
      FROM (SELECT *, {_ROUTE} AS route FROM unpaid_sessions WHERE reach_stage BETWEEN 0 AND 3))
"""


def event_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event timestamp for each step of each unpaid session."""
    return expand_sessions(spark, data_dir).select(
        "session_id", "step", "event_timestamp"
    )


EVENT_CLOCK_SQL = (
    f"SELECT session_id, step, event_timestamp FROM ({EXPAND_SESSIONS_SQL})"
)


def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each store order to its sequential session ID in the backfilled log."""
    order_ids = read_table(spark, data_dir, "store_orders").select("order_id")
    return event_log.assign_sequential_ids(
        order_ids, ["order_id"], "session_id", "SES_", event_log.FIRST_SESSION_NO
    )


SEQUENTIAL_IDS_SQL = """
SELECT order_id, 'SES_' || (800000 + row_number() OVER (ORDER BY order_id)) AS session_id
FROM store_orders
"""


def backfilled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event log with sequential IDs from the store's orders and unpaid sessions."""
    return event_log.build_event_log(*_read_store_tables(spark, data_dir))


BACKFILLED_EVENTS_SQL = f"""
WITH sessions AS (
    SELECT * REPLACE ('SES_' || (800000 + row_number() OVER (ORDER BY reach_stage < 3, session_id))
                      AS session_id), {_ROUTE} AS route
    FROM ({COMBINE_SESSIONS_SQL}))
SELECT 'EVT_' || (899999 + row_number() OVER (ORDER BY session_id, step)) AS event_id, user_id,
       session_id, base_ts + to_minutes(step) AS event_timestamp, event_type,
       cart_value AS cart_value_inr
FROM (SELECT *, unnest(route) AS event_type, generate_subscripts(route, 1) - 1 AS step
      FROM sessions)
"""


def sort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the tracked event log by session and timestamp, adding a global row number."""
    return event_log.sort_events(read_table(spark, data_dir, "user_events"))


SORT_EVENTS_SQL = """
SELECT event_id, user_id, session_id, event_timestamp, event_type, cart_value_inr,
       row_number() OVER (ORDER BY session_id NULLS FIRST, event_timestamp NULLS FIRST, event_id,
           user_id NULLS FIRST, event_type NULLS FIRST, cart_value_inr NULLS FIRST) AS position
FROM user_events
"""


def implied_abandoned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unpaid sessions from the store's order count, assuming a 70% abandonment rate."""
    order_count = F.count("*")
    return read_table(spark, data_dir, "store_orders").agg(
        order_count.alias("order_count"),
        event_log.implied_unpaid_sessions(order_count).alias("implied_unpaid_sessions"),
    )


IMPLIED_ABANDONED_SESSIONS_SQL = """
SELECT count(*) AS order_count, (7 * count(*) + 1) // 3 AS implied_unpaid_sessions FROM store_orders
"""


def order_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unpaid session count supplied for a backfill with the benchmark estimate."""
    return event_log.order_calibration(*_read_store_tables(spark, data_dir))


ORDER_CALIBRATION_SQL = f"""
SELECT *, supplied_unpaid_sessions / nullif(supplied_unpaid_sessions + order_count, 0)
              AS supplied_abandonment_rate
FROM (SELECT *, (7 * order_count + 1) // 3 AS implied_unpaid_sessions,
             (SELECT count(*) FROM unpaid_sessions WHERE reach_stage IN (0, 1, 2))
                 AS supplied_unpaid_sessions
      FROM ({ORDER_SPAN_SQL}))
"""
