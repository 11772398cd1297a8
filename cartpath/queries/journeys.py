"""Reports on event sequences within sessions."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.operators import chances, journeys
from cartpath.queries import sql_parts as sql
from cartpath.sources.tables import read_events

_STEPS = f"""
SELECT session_id, event_timestamp, event_type, {sql.STAGE_NO} AS stage_no,
       max(cart_value_inr) AS cart_value_inr
FROM user_events
WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND {sql.STAGE_NO} IS NOT NULL
GROUP BY ALL
"""


def next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the type of the next event in its session."""
    return journeys.next_event(read_events(spark, data_dir))


NEXT_EVENT_SQL = """
SELECT event_id, session_id, event_timestamp, event_type,
       lead(event_type) OVER (PARTITION BY session_id
           ORDER BY event_timestamp NULLS FIRST, event_id, event_type NULLS FIRST) AS next_event
FROM user_events
"""


def next_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false positives and false negatives of the next-event abandonment heuristic.

    The heuristic misclassifies sessions in which the user returns to browsing before paying.
    """
    return journeys.audit_next_event_abandonment(read_events(spark, data_dir))


NEXT_EVENT_AUDIT_SQL = f"""
SELECT count(*) FILTER (carted) AS carted_sessions, count(*) FILTER (flagged) AS flagged_sessions,
       count(*) FILTER (flagged AND paid) AS flagged_paid_sessions,
       count(*) FILTER (carted AND NOT paid) AS abandoned_sessions,
       count(*) FILTER (carted AND NOT paid AND NOT flagged) AS missed_sessions,
       flagged_paid_sessions / nullif(flagged_sessions, 0) AS false_alarm_rate
FROM (SELECT bool_or({sql.CART}) AS carted, bool_or({sql.PAYMENT}) AS paid,
             bool_or({sql.CART} AND coalesce(next_event, '')
                     NOT IN ('Checkout Initiated', 'Payment Completed')) AS flagged
      FROM ({NEXT_EVENT_SQL}) GROUP BY session_id)
"""


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between funnel stages, including entries and exits, for a flow chart."""
    return journeys.stage_transitions(read_events(spark, data_dir))


STAGE_TRANSITIONS_SQL = f"""
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT session_id) AS sessions,
       moves / sum(moves) OVER (PARTITION BY from_stage) AS move_share
FROM (SELECT session_id, unnest(['Start'] || route) AS from_stage,
             unnest(route || ['Exit']) AS to_stage
      FROM (SELECT session_id, list(event_type ORDER BY event_timestamp, stage_no) AS route
            FROM ({_STEPS}) GROUP BY session_id))
GROUP BY from_stage, to_stage
"""


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funnel paths by session count and sum the cart value for each path."""
    return journeys.rank_session_paths(read_events(spark, data_dir))


SESSION_PATHS_SQL = rf"""
SELECT regexp_replace(letters, '(V)+|(C)+|(K)+|(P)+', '\1\2\3\4', 'g') AS path,
       count(*) AS sessions, sessions / sum(sessions) OVER () AS session_share,
       {sql.total("largest")} AS cart_value_inr,
       row_number() OVER (ORDER BY sessions DESC, path) AS path_rank
FROM (SELECT string_agg('VCKP'[stage_no + 1], '' ORDER BY event_timestamp, stage_no) AS letters,
             max(cart_value_inr) AS largest
      FROM ({_STEPS}) GROUP BY session_id)
GROUP BY path
"""


def browsing_loop_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion and lost GMV for cart sessions with and without a return to browsing."""
    return journeys.browsing_loop_impact(read_events(spark, data_dir))


BROWSING_LOOP_IMPACT_SQL = f"""
WITH carts AS (
    SELECT min(event_timestamp) FILTER ({sql.CART}) AS carted_at,
           coalesce(min(event_timestamp) FILTER ({sql.CHECKOUT}), 'infinity') AS checkout_at,
           coalesce(list(event_timestamp) FILTER ({sql.VIEW}), []) AS views,
           bool_or({sql.PAYMENT}) AS paid, max(cart_value_inr) AS largest
    FROM user_events WHERE session_id IS NOT NULL GROUP BY session_id HAVING carted_at IS NOT NULL)
SELECT len([v FOR v IN views IF v > carted_at AND v < checkout_at]) > 0 AS looped,
       count(*) AS sessions, count(*) FILTER (paid) AS paid_sessions,
       paid_sessions / sessions AS conversion_rate,
       paid_sessions / nullif(sum(paid_sessions) OVER (), 0) AS share_of_paid,
       {sql.total("largest", "NOT paid")} AS lost_gmv_inr
FROM carts GROUP BY looped
"""


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median, p90 and max time between consecutive stages by month."""
    return journeys.stage_durations(read_events(spark, data_dir))


STAGE_DURATIONS_SQL = f"""
WITH firsts AS (
    SELECT session_id, event_type, stage_no, min(event_timestamp) AS first_at
    FROM ({_STEPS}) GROUP BY ALL),
waits AS (
    SELECT {sql.month("a.first_at")} AS stage_month, a.event_type AS from_stage,
           list_sort(list({sql.whole(sql.SECOND_MICROS, "a.first_at", "b.first_at")})) AS s
    FROM firsts a JOIN firsts b
      ON a.session_id = b.session_id AND b.stage_no = a.stage_no + 1 AND b.first_at >= a.first_at
    GROUP BY ALL)
SELECT stage_month, from_stage, len(s) AS sessions, list_avg(s) AS mean_seconds,
       s[(len(s) + 1) // 2] AS median_seconds, s[(9 * len(s) + 9) // 10] AS p90_seconds,
       s[-1] AS max_seconds
FROM waits
"""


def stage_conversion_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of eventual payment by stage and month, over any number of loops."""
    return chances.compute_conversion_probabilities(read_events(spark, data_dir))
