"""Dashboard KPIs and trends over the tracked event log."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.operators import kpis, trends
from cartpath.operators.customers import get_primary_states
from cartpath.queries import sql_parts as sql
from cartpath.sources.tables import read_events, read_table


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level dashboard KPIs as a single row."""
    return kpis.dashboard_kpis(read_events(spark, data_dir))


DASHBOARD_KPIS_SQL = f"""
SELECT * EXCLUDE (hundredths),
       format('₹{{}}{{:,}}.{{:02d}} Cr', if(lost_gmv_inr < 0 AND hundredths > 0, '-', ''),
              hundredths // 100, hundredths % 100) AS lost_gmv_display
FROM (SELECT *, floor(abs(lost_gmv_inr) + 50000)::BIGINT // 100000 AS hundredths
      FROM ({sql.kpis()}))
"""


def kpi_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of paid sessions to sessions with a product view."""
    return dashboard_kpis(spark, data_dir).select("conversion_rate")


KPI_CONVERSION_RATE_SQL = f"SELECT conversion_rate FROM ({DASHBOARD_KPIS_SQL})"


def kpi_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart abandonment rate: (cart sessions - paid sessions) / cart sessions."""
    return dashboard_kpis(spark, data_dir).select("cart_abandonment_rate")


KPI_CART_ABANDONMENT_SQL = f"SELECT cart_abandonment_rate FROM ({DASHBOARD_KPIS_SQL})"


def kpi_lost_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost GMV, the sum of each abandoned session's maximum cart value."""
    return dashboard_kpis(spark, data_dir).select("lost_gmv_inr")


KPI_LOST_GMV_SQL = f"SELECT lost_gmv_inr FROM ({DASHBOARD_KPIS_SQL})"


def kpi_completed_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed GMV, the total value of all payment events."""
    return dashboard_kpis(spark, data_dir).select("completed_gmv_inr")


KPI_COMPLETED_GMV_SQL = f"SELECT completed_gmv_inr FROM ({DASHBOARD_KPIS_SQL})"


def lost_gmv_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost GMV formatted in crore for the dashboard card."""
    return dashboard_kpis(spark, data_dir).select("lost_gmv_display")


LOST_GMV_DISPLAY_SQL = f"SELECT lost_gmv_display FROM ({DASHBOARD_KPIS_SQL})"


def kpis_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by device."""
    return kpis.kpis_by(read_events(spark, data_dir), ["device"])


KPIS_BY_DEVICE_SQL = sql.kpis("user_events", "device")


def kpis_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by event date, matching the dashboard's date filter."""
    return kpis.kpis_by_day(read_events(spark, data_dir))


KPIS_BY_DAY_SQL = sql.kpis(
    "(SELECT *, event_timestamp::DATE AS event_date FROM user_events)", "event_date"
)


def kpis_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a KPI cube over month and device, including subtotals and the grand total."""
    return kpis.kpis_cube(read_events(spark, data_dir))


KPIS_CUBE_SQL = sql.kpis(
    f"""(SELECT * REPLACE (if(slice_level LIKE '%device', device, NULL) AS device),
                if(slice_level LIKE 'month%', {sql.month("event_timestamp")}, NULL) AS event_month
         FROM (SELECT *, unnest(['month_device', 'month', 'device', 'all']) AS slice_level
               FROM user_events))""",
    "slice_level",
    "event_month",
    "device",
)


def kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by the customer's primary state."""
    user_states = get_primary_states(read_table(spark, data_dir, "raw_customers"))
    return kpis.kpis_by_user_attribute(
        read_events(spark, data_dir), user_states, "customer_state"
    )


KPIS_BY_STATE_SQL = sql.kpis(
    """(FROM user_events LEFT JOIN (
            SELECT customer_unique_id AS user_id, customer_state FROM raw_customers
            WHERE customer_state IS NOT NULL GROUP BY customer_unique_id, customer_state
            QUALIFY row_number() OVER (PARTITION BY customer_unique_id
                                       ORDER BY count(*) DESC, customer_state) = 1
        ) USING (user_id))""",
    "customer_state",
)


def kpis_trailing_28_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over a rolling 28-day window, counting each session once per window."""
    return kpis.compute_rolling_kpis(read_events(spark, data_dir), 28)


KPIS_TRAILING_28_DAYS_SQL = sql.kpis(
    """(FROM (SELECT *, event_timestamp::DATE + unnest(range(28))::INT AS window_end
              FROM user_events)
        WHERE window_end IN (SELECT event_timestamp::DATE FROM user_events))""",
    "window_end",
)


def conversion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily conversion anomalies, such as outages, by z-score against the prior 28 days."""
    return trends.conversion_anomalies(read_events(spark, data_dir))


CONVERSION_ANOMALIES_SQL = f"""
WITH daily AS (
    SELECT event_timestamp::DATE AS event_date, count(DISTINCT session_id) FILTER ({sql.VIEW}) AS v,
           count(DISTINCT session_id) FILTER ({sql.PAYMENT}) AS p
    FROM user_events WHERE event_timestamp IS NOT NULL GROUP BY ALL)
SELECT event_date, v AS viewed_sessions, p AS paid_sessions, b AS baseline_rate,
       CASE WHEN v > 0 AND b > 0 AND b < 1 THEN round((p - v * b) / sqrt(v * b * (1 - b)), 4) END
           AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM (SELECT *, (SELECT sum(p) / nullif(sum(v), 0) FROM daily e
                 WHERE d.event_date - e.event_date BETWEEN 1 AND 28) AS b FROM daily d)
"""


def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month conversion change into rate and mix effects by device."""
    return trends.conversion_change_drivers(read_events(spark, data_dir))


CONVERSION_CHANGE_DRIVERS_SQL = f"""
WITH entries AS (
    SELECT DISTINCT ON (session_id) {sql.month("event_timestamp")} AS view_month,
           coalesce(device, 'unknown') AS device,
           EXISTS (FROM user_events p WHERE p.session_id = e.session_id AND {sql.PAYMENT}) AS paid
    FROM user_events e WHERE {sql.VIEW} AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
    ORDER BY event_timestamp, coalesce(e.device, 'unknown')),
this AS (
    SELECT view_month, device, count(*) AS n, count(*) FILTER (paid) AS p, avg(paid::INT) AS r,
           count(*) / sum(count(*)) OVER (PARTITION BY view_month) AS w
    FROM entries GROUP BY view_month, device),
previous AS (SELECT * REPLACE ((view_month + INTERVAL 1 MONTH)::DATE AS view_month) FROM this),
paired AS (
    SELECT view_month, device, coalesce(this.n, 0) AS sessions,
           coalesce(this.p, 0) AS paid_sessions,
           coalesce(this.r, 0) AS r1, coalesce(this.w, 0) AS w1,
           coalesce(previous.r, 0) AS r0, coalesce(previous.w, 0) AS w0
    FROM this FULL JOIN previous USING (view_month, device))
SELECT view_month, device, sessions, paid_sessions, (r1 - r0) * (w1 + w0) / 2 AS rate_effect,
       (w1 - w0) * (r1 + r0) / 2 AS mix_effect
FROM paired
WHERE view_month IN (SELECT view_month FROM this INTERSECT SELECT view_month FROM previous)
"""
