"""Reports on recency, frequency and monetary (RFM) scores and customer segments."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.functions import segments
from cartpath.jobs.refresh import store_segment_history
from cartpath.operators import rfm, segment_changes
from cartpath.queries import sql_parts as sql
from cartpath.schemas import EVENT_FACT
from cartpath.sources.tables import read_events, read_table
from cartpath.sources.warehouse import Warehouse

_FACT_COLUMNS = ", ".join(EVENT_FACT.names)


def snapshot_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot time used for recency and the start of the one-year lookback window."""
    return rfm.snapshot_window(read_events(spark, data_dir))


SNAPSHOT_WINDOW_SQL = f"""
SELECT snapshot_at, snapshot_at - to_days(lookback) AS window_start FROM ({sql.latest_snapshot()})
"""


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events within the one-year lookback window used for scoring."""
    events = read_events(spark, data_dir).select(*EVENT_FACT.names)
    return rfm.filter_to_lookback(events, rfm.get_snapshot_time(events))


LOOKBACK_FILTER_SQL = f"""
SELECT {_FACT_COLUMNS} FROM user_events
WHERE event_timestamp >= (SELECT window_start FROM ({SNAPSHOT_WINDOW_SQL}))
"""


def stage_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the payment events."""
    return rfm.filter_by_stage(read_events(spark, data_dir)).select(*EVENT_FACT.names)


STAGE_FILTER_SQL = f"SELECT {_FACT_COLUMNS} FROM user_events WHERE {sql.PAYMENT}"


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw recency, frequency and monetary values for each recent buyer."""
    return rfm.compute_rfm_base(read_events(spark, data_dir))


RFM_BASE_SQL = f"""
SELECT * EXCLUDE (scoring) FROM ({sql.buyer_measures("user_events", sql.latest_snapshot())})
"""


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole days since each recent buyer's last payment."""
    return rfm_base(spark, data_dir).select("user_id", "Recency")


CUSTOMER_RECENCY_SQL = f"SELECT user_id, Recency FROM ({RFM_BASE_SQL})"


def customer_frequency_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent buyer's paid session count and total spend."""
    return rfm_base(spark, data_dir).drop("Recency")


CUSTOMER_FREQUENCY_MONETARY_SQL = (
    f"SELECT user_id, Frequency, Monetary FROM ({RFM_BASE_SQL})"
)


def threshold_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recent buyer's frequency using fixed thresholds."""
    frequency_score = segments.threshold_score("Frequency").alias("F_Score")
    return rfm_base(spark, data_dir).select("user_id", "Frequency", frequency_score)


THRESHOLD_SCORE_SQL = f"""
SELECT user_id, Frequency, {sql.frequency_score("Frequency")} AS F_Score FROM ({RFM_BASE_SQL})
"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with each recent buyer's RFM measures, scores and segment."""
    return rfm.rfm_segments(read_events(spark, data_dir))


CUSTOMER_SEGMENTS_SQL = sql.customer_segments()


def rfm_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent buyer's three-digit RFM code, such as 513."""
    return customer_segments(spark, data_dir).select("user_id", "RFM_Score")


RFM_CODE_SQL = f"SELECT user_id, RFM_Score FROM ({CUSTOMER_SEGMENTS_SQL})"


def assign_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent buyer's segment and the R and F scores that determine it."""
    customers = customer_segments(spark, data_dir)
    return customers.select("user_id", "R_Score", "F_Score", "Customer_Segment")


ASSIGN_SEGMENT_SQL = f"""
SELECT user_id, R_Score, F_Score, Customer_Segment FROM ({CUSTOMER_SEGMENTS_SQL})
"""


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment, largest segment first."""
    return rfm.segment_counts(customer_segments(spark, data_dir))


SEGMENT_COUNTS_SQL = f"""
SELECT Customer_Segment, count(*) AS customers FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY ALL
"""


def rfm_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of raw values for each recency, frequency and monetary score."""
    return rfm.score_ranges(customer_segments(spark, data_dir))


RFM_SCORE_RANGES_SQL = f"""
SELECT measure, score, count(*) AS customers, min(worth) AS lowest, max(worth) AS highest
FROM (SELECT unnest(['Recency', 'Frequency', 'Monetary']) AS measure,
             unnest([R_Score, F_Score, M_Score]) AS score,
             unnest([Recency, Frequency, Monetary]) AS worth
      FROM ({CUSTOMER_SEGMENTS_SQL}))
GROUP BY measure, score
"""


def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and value of each customer segment, largest first."""
    return rfm.segment_profile(customer_segments(spark, data_dir))


RFM_SEGMENT_PROFILE_SQL = f"""
SELECT Customer_Segment, count(*) AS customers,
       row_number() OVER (ORDER BY customers DESC, Customer_Segment)::INT AS size_rank,
       customers / sum(customers) OVER () AS customer_share,
       {sql.total("Monetary")} AS monetary_inr,
       monetary_inr / nullif(sum(monetary_inr) OVER (), 0) AS monetary_share,
       avg(Recency) AS mean_recency, avg(Frequency) AS mean_frequency,
       list_sort(list(Monetary))[(count(*) + 1) // 2] AS median_monetary_inr
FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY Customer_Segment
"""


def rfm_lookback_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer segments across four lookback windows."""
    return segment_changes.compare_lookbacks(read_events(spark, data_dir))


_LOOKBACK_SNAPSHOTS = f"""
SELECT days AS scoring, snapshot_at, days AS lookback
FROM (SELECT snapshot_at, unnest([90, 180, 365, 730]) AS days FROM ({sql.latest_snapshot()}))
"""

RFM_LOOKBACK_COMPARISON_SQL = f"""
WITH scored AS ({sql.scored_buyers(sql.buyer_measures("user_events", _LOOKBACK_SNAPSHOTS))})
SELECT s.scoring AS lookback_days, s.Customer_Segment, count(*) AS customers,
       {sql.total("s.Monetary")} AS monetary_inr,
       count(*) FILTER (s.Customer_Segment = usual.Customer_Segment) AS same_as_365
FROM scored s LEFT JOIN (FROM scored WHERE scoring = 365) usual USING (user_id) GROUP BY ALL
"""


def rfm_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the store's buyers within each product category."""
    return rfm.rfm_from_orders(
        read_table(spark, data_dir, "store_orders"), ["category"]
    )


_CATEGORY_MEASURES = f"""
SELECT category AS scoring, user_id, count(*) AS Frequency,
       {sql.total("transaction_amount_inr")} AS Monetary,
       {sql.whole(sql.DAY_MICROS, "max(order_timestamp)", "snapshot_at")} AS Recency
FROM (SELECT *, max(order_timestamp) OVER () + INTERVAL 1 DAY AS snapshot_at FROM store_orders)
WHERE user_id IS NOT NULL AND order_timestamp >= snapshot_at - INTERVAL 365 DAY
GROUP BY category, user_id, snapshot_at
"""

RFM_BY_CATEGORY_SQL = f"""
SELECT * RENAME (scoring AS category) FROM ({sql.scored_buyers(_CATEGORY_MEASURES)})
"""


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments over the last 90 days."""
    return segment_changes.segment_migration(read_events(spark, data_dir))


_BEFORE_LAST_90_DAYS = """(
    FROM user_events
    WHERE event_timestamp < (SELECT max(event_timestamp) - INTERVAL 90 DAY FROM user_events))"""

RFM_SEGMENT_MIGRATION_SQL = f"""
SELECT coalesce(earlier.Customer_Segment, 'Unscored') AS from_segment,
       coalesce(later.Customer_Segment, 'Unscored') AS to_segment, count(*) AS customers,
       customers / sum(customers) OVER (PARTITION BY from_segment) AS move_share,
       {sql.total("coalesce(later.Monetary, 0) - coalesce(earlier.Monetary, 0)")}
           AS monetary_change_inr
FROM ({sql.customer_segments(_BEFORE_LAST_90_DAYS)}) earlier
FULL JOIN ({CUSTOMER_SEGMENTS_SQL}) later USING (user_id)
GROUP BY from_segment, to_segment
"""


def segment_size_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project current segment sizes eight periods ahead using the observed transition rates."""
    return segment_changes.segment_size_projection(
        rfm_segment_migration(spark, data_dir)
    )


SEGMENT_SIZE_PROJECTION_SQL = f"""
WITH RECURSIVE states AS (FROM unnest({[*segments.SEGMENTS, segments.UNSCORED]}) s(state)),
shares AS MATERIALIZED (
    SELECT state, coalesce(to_segment, state) AS target, coalesce(move_share, 1) AS share
    FROM states LEFT JOIN ({RFM_SEGMENT_MIGRATION_SQL}) ON nullif(from_segment, 'Unscored') = state
    UNION ALL SELECT state, state, 0 FROM states),
holdings(period_no, state, held) AS (
    SELECT 0, state, coalesce(customers, 0)::DOUBLE
    FROM states LEFT JOIN ({SEGMENT_COUNTS_SQL}) ON Customer_Segment = state
    UNION ALL
    SELECT period_no + 1, target, sum(held * share) FROM holdings JOIN shares USING (state)
    WHERE period_no < 8 GROUP BY ALL)
SELECT period_no, state AS Customer_Segment, held AS expected_customers FROM holdings
"""


def rfm_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each customer's segment history (SCD Type 2) from monthly snapshots."""
    return store_segment_history(
        Warehouse.temporary(spark), read_events(spark, data_dir)
    )


_MONTHLY_SNAPSHOTS = """
SELECT snapshot_at::DATE AS scoring, snapshot_at, 365 AS lookback
FROM (SELECT unnest(generate_series(date_trunc('month', min(event_timestamp)) + INTERVAL 1 MONTH,
                                    max(event_timestamp), INTERVAL 1 MONTH)) AS snapshot_at
      FROM user_events)
"""

RFM_SEGMENT_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, (lag(scoring) OVER months + INTERVAL 1 MONTH = scoring
               AND lag(Customer_Segment) OVER months = Customer_Segment) IS NOT TRUE AS opens
    FROM ({sql.scored_buyers(sql.buyer_measures("user_events", _MONTHLY_SNAPSHOTS))})
    WINDOW months AS (PARTITION BY user_id ORDER BY scoring)),
runs AS (
    SELECT user_id, min(scoring) AS valid_from, max(scoring) AS last_month, Customer_Segment
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY scoring) AS run FROM marked)
    GROUP BY user_id, run, Customer_Segment)
SELECT user_id, valid_from,
       (SELECT min(scoring) FROM ({_MONTHLY_SNAPSHOTS}) WHERE scoring > last_month) AS valid_to,
       Customer_Segment
FROM runs
"""
