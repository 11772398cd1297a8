"""Data quality reports for the tracked event log."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.operators import quality
from cartpath.queries import sql_parts as sql
from cartpath.queries.visitors import AUTOMATED_TRAFFIC_SQL
from cartpath.sources.tables import read_events

LATEST_DELIVERIES = """
SELECT * FROM user_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, user_id DESC NULLS LAST,
    session_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, event_type DESC NULLS LAST,
    cart_value_inr DESC NULLS LAST, device DESC NULLS LAST) = 1
"""


def event_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event in the fact table schema, with its first validation failure, if any."""
    return quality.validate_events(read_events(spark, data_dir).drop("device")).drop(
        "received_at"
    )


_ROW_RULES = """
SELECT event_id, user_id, session_id, event_timestamp, event_type,
       coalesce(cart_value_inr, 0) AS cart_value_inr, received_at,
       CASE WHEN event_id = '' THEN 'missing event_id'
            WHEN length(event_id) > 64 THEN 'event_id too long'
            WHEN coalesce(user_id, '') = '' THEN 'missing user_id'
            WHEN length(user_id) > 64 THEN 'user_id too long'
            WHEN coalesce(session_id, '') = '' THEN 'missing session_id'
            WHEN length(session_id) > 64 THEN 'session_id too long'
            WHEN coalesce(event_type, '') = '' THEN 'missing event_type'
            WHEN length(event_type) > 32 THEN 'event_type too long'
            WHEN event_timestamp IS NULL THEN 'no valid event_timestamp' END AS reason
FROM user_events
"""

EVENT_CONTRACT_SQL = f"""
SELECT * EXCLUDE (received_at, reason),
       coalesce(reason, if(row_number() OVER deliveries > 1, 'repeated event_id', NULL)) AS reason
FROM ({_ROW_RULES}) checked
WINDOW deliveries AS (PARTITION BY event_id, checked.reason
    ORDER BY received_at, user_id, session_id, event_timestamp, event_type, cart_value_inr)
"""


def event_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event log's violations of each constraint in the event fact schema."""
    return quality.event_contract_audit(read_events(spark, data_dir))


_VIOLATIONS = [
    ("missing", "event_id", "count(*) - count(event_id)"),
    ("missing", "user_id", "count(*) - count(user_id)"),
    ("missing", "session_id", "count(*) - count(session_id)"),
    ("missing", "event_timestamp", "count(*) - count(event_timestamp)"),
    ("missing", "event_type", "count(*) - count(event_type)"),
    ("missing", "cart_value_inr", "count(*) - count(cart_value_inr)"),
    ("too_long", "event_id", "count(*) FILTER (length(event_id) > 64)"),
    ("too_long", "user_id", "count(*) FILTER (length(user_id) > 64)"),
    ("too_long", "session_id", "count(*) FILTER (length(session_id) > 64)"),
    ("too_long", "event_type", "count(*) FILTER (length(event_type) > 32)"),
    ("duplicate_key", "event_id", "count(*) - count(DISTINCT event_id)"),
    ("unknown_stage", "event_type", f"count(event_type) - count({sql.STAGE_NO})"),
]

EVENT_CONTRACT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, '{column}' AS column_name, {count_expr} AS violations,
               count(*) AS rows_checked FROM user_events"""
    for rule, column, count_expr in _VIOLATIONS
)


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with duplicate payments, which inflate completed GMV and monetary scores."""
    return quality.repeated_payments(read_events(spark, data_dir))


REPEATED_PAYMENTS_SQL = f"""
SELECT session_id, count(*) AS payment_rows, count(DISTINCT event_id) AS payment_events,
       {sql.total("cart_value_inr")} AS counted_inr,
       (counted_inr - max(coalesce(cart_value_inr, 0)))::DECIMAL(22, 2) AS excess_inr,
       CASE payment_events WHEN 1 THEN 'redelivered' WHEN payment_rows THEN 'paid_again'
            ELSE 'both' END AS cause
FROM user_events WHERE {sql.PAYMENT} AND session_id IS NOT NULL
GROUP BY session_id HAVING payment_rows > 1
"""


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving events change each day's KPIs after the midnight cutoff."""
    return quality.late_arrival_impact(read_events(spark, data_dir))


LATE_ARRIVAL_IMPACT_SQL = f"""
WITH dated AS (
    SELECT *, event_timestamp::DATE AS event_date, received_at::DATE > event_date AS late
    FROM user_events WHERE event_timestamp IS NOT NULL),
delays AS (
    SELECT event_date, count(*) AS event_rows, count(*) FILTER (late) AS late_rows,
           greatest(max({sql.whole(sql.SECOND_MICROS, "event_timestamp", "received_at")}), 0)
               AS max_delay_seconds
    FROM dated GROUP BY event_date)
SELECT delays.*, coalesce(early.paid_sessions, 0) AS first_paid_sessions,
       whole.paid_sessions AS final_paid_sessions,
       coalesce(early.lost_gmv_inr, 0) AS first_lost_gmv_inr,
       whole.lost_gmv_inr AS final_lost_gmv_inr
FROM delays JOIN ({sql.kpis("dated", "event_date")}) whole USING (event_date)
LEFT JOIN ({sql.kpis("(FROM dated WHERE NOT late)", "event_date")}) early USING (event_date)
"""


def funnel_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the funnel for the raw event log and after each cleaning step.

    The steps keep the latest record per event, normalize stage labels and remove bot sessions.
    """
    return quality.funnel_after_cleaning(read_events(spark, data_dir))


FUNNEL_AFTER_CLEANING_SQL = f"""
WITH step_0 AS (FROM user_events),
step_1 AS ({LATEST_DELIVERIES}),
step_2 AS (
    SELECT step_1.* REPLACE (coalesce(label, event_type) AS event_type)
    FROM step_1 LEFT JOIN unnest({sql.STAGE_LABELS}) labels(label)
      ON lower(label) = translate(trim(replace(event_type, chr(160), ' '), ' '),
                                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')),
step_3 AS (FROM step_2 ANTI JOIN ({AUTOMATED_TRAFFIC_SQL}) USING (session_id))
""" + " UNION ALL ".join(
    f"SELECT {step} AS step_no, * FROM ({sql.funnel(f'step_{step}')})"
    for step in range(4)
)
