"""Reports on sessionization, identity resolution and bot traffic."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.operators import visitors, visits
from cartpath.queries import sql_parts as sql
from cartpath.sources.tables import read_events


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits using a 30-minute inactivity timeout."""
    return visits.sessionize_by_inactivity(read_events(spark, data_dir))


SESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH gaps AS (
    SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS previous
    FROM user_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (previous IS NULL OR event_timestamp > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit_no
    FROM gaps)
SELECT user_id, visit_no, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(DISTINCT event_id) AS event_count, count(DISTINCT session_id) AS source_sessions,
       bool_or({sql.CART}) AS carted, bool_or({sql.PAYMENT}) AS paid,
       max(cart_value_inr) AS cart_value_inr
FROM numbered GROUP BY user_id, visit_no
"""


def automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bot sessions by their peak event rate."""
    return visitors.detect_bot_sessions(read_events(spark, data_dir))


AUTOMATED_TRAFFIC_SQL = """
WITH bursts AS (
    SELECT *, count(*) OVER (PARTITION BY session_id ORDER BY epoch_us(first_at)
                             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS burst
    FROM (SELECT session_id, event_id, min(event_timestamp) AS first_at, min(user_id) AS user_id
          FROM user_events WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
          GROUP BY ALL))
SELECT session_id, min(user_id) AS user_id, count(*) AS event_count, max(burst) AS peak_events,
       first(first_at ORDER BY burst DESC, first_at) AS peak_at
FROM bursts GROUP BY session_id HAVING peak_events >= 30
"""


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that are linked by shared sessions, directly or transitively."""
    return visitors.resolve_identity_groups(read_events(spark, data_dir))


IDENTITY_GROUPS_SQL = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT session_id, user_id FROM user_events WHERE user_id IS NOT NULL),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM seen a JOIN seen b USING (session_id)),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM seen
    UNION SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY user_id
"""
