"""DuckDB SQL fragments shared across reports."""

VIEW = "event_type IS NOT DISTINCT FROM 'Product View'"
CART = "event_type IS NOT DISTINCT FROM 'Add to Cart'"
CHECKOUT = "event_type IS NOT DISTINCT FROM 'Checkout Initiated'"
PAYMENT = "event_type IS NOT DISTINCT FROM 'Payment Completed'"

STAGE_LABELS = (
    "['Product View', 'Add to Cart', 'Checkout Initiated', 'Payment Completed']"
)
STAGE_NO = f"(list_position({STAGE_LABELS}, event_type) - 1)"

SECOND_MICROS = 1_000_000
DAY_MICROS = 86_400 * SECOND_MICROS

PREPARED_ORDERS = """
SELECT order_id, customer_unique_id AS user_id, order_purchase_timestamp AS order_timestamp,
       TRY_CAST(paid AS DECIMAL(12, 2)) AS transaction_amount_inr
FROM raw_orders
JOIN (SELECT order_id, coalesce(sum(payment_value), 0) AS paid FROM raw_payments GROUP BY ALL)
     USING (order_id)
JOIN raw_customers USING (customer_id)
"""


def total(amount: str, condition: str = "true") -> str:
    """Build SQL for a monetary sum that defaults to zero when there are no values."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(22, 2)"


def whole(unit_micros: int, start: str, end: str) -> str:
    """Build SQL for the elapsed time between two timestamps, in whole units."""
    return f"((epoch_us({end}) - epoch_us({start})) // {unit_micros})"


def month(timestamp: str) -> str:
    """Build SQL that truncates a timestamp to the first day of its month."""
    return f"date_trunc('month', {timestamp})::DATE"


def stage_flags(events: str = "user_events") -> str:
    """Build SQL for the per-session funnel stage flags."""
    return f"""
    SELECT session_id, user_id, min(event_timestamp) AS session_start,
           bool_or({VIEW})::INT AS visited_product, bool_or({CART})::INT AS added_to_cart,
           bool_or({CHECKOUT})::INT AS initiated_checkout,
           bool_or({PAYMENT})::INT AS completed_payment, max(cart_value_inr) AS final_cart_value
    FROM {events} GROUP BY ALL
    """


def funnel(events: str = "user_events", slices: str = "") -> str:
    """Build funnel summary SQL; ``slices`` are leading select items, each followed by a comma."""
    viewed_sessions = "sum(visited_product)"
    return f"""
    SELECT {slices} count(DISTINCT session_id) AS total_sessions,
           {viewed_sessions}::BIGINT AS product_view_sessions,
           sum(visited_product & added_to_cart)::BIGINT AS cart_sessions,
           sum(added_to_cart & initiated_checkout)::BIGINT AS checkout_sessions,
           sum(initiated_checkout & completed_payment)::BIGINT AS payment_sessions,
           ((20000 * sum(completed_payment) + {viewed_sessions}) // nullif(2 * {viewed_sessions}, 0))::DOUBLE / 100
               AS session_conversion_rate_pct,
           sum(if(added_to_cart > completed_payment, coalesce(final_cart_value, 0), 0))
               ::DECIMAL(22, 2) AS lost_cart_gmv_inr
    FROM ({stage_flags(events)}) flags GROUP BY ALL
    """


def kpis(events: str = "user_events", *slices: str) -> str:
    """Build SQL for the dashboard KPIs, grouped by the ``slices`` columns of ``events``."""
    group_keys = "".join(f"{name}, " for name in slices)
    return f"""
    SELECT {group_keys} count(*) FILTER (viewed) AS viewed_sessions,
           count(*) FILTER (carted) AS carted_sessions, count(*) FILTER (paid) AS paid_sessions,
           coalesce(paid_sessions / nullif(viewed_sessions, 0), 0) AS conversion_rate,
           coalesce((carted_sessions - paid_sessions) / nullif(carted_sessions, 0), 0)
               AS cart_abandonment_rate,
           {total("largest", "carted AND NOT paid")} AS lost_gmv_inr,
           {total("completed")} AS completed_gmv_inr
    FROM (SELECT {group_keys} session_id, bool_or({VIEW}) AS viewed, bool_or({CART}) AS carted,
                 bool_or({PAYMENT}) AS paid, max(cart_value_inr) AS largest,
                 sum(cart_value_inr) FILTER ({PAYMENT}) AS completed
          FROM {events} GROUP BY ALL)
    GROUP BY ({", ".join(slices)})
    """


def scaled_edges(values: str, num_bins: int) -> str:
    """Build SQL for a sorted list's distinct interpolated quantiles, multiplied by ``num_bins``."""
    index = f"k * (len({values}) - 1) // {num_bins}"
    remainder = f"(k * (len({values}) - 1) % {num_bins})"
    lower = f"{values}[{index} + 1]"
    upper = f"coalesce({values}[{index} + 2], 0)"
    edge = f"{lower} * ({num_bins} - {remainder}) + {upper} * {remainder}"
    return f"list_sort(list_distinct([{edge} FOR k IN range({num_bins + 1})]))"


def quantile_score(
    value: str, edges: str, num_bins: int, ascending: bool = True
) -> str:
    """Build SQL for a value's quantile score, using bin edges from :func:`scaled_edges`."""
    bin_index = f"len([edge FOR edge IN {edges}[2:] IF edge < {value} * {num_bins}])"
    score = f"round_even(1 + {num_bins - 1} * {bin_index} / (len({edges}) - 2), 0)"
    return f"""
    (CASE WHEN {value} IS NULL THEN NULL WHEN len({edges}) < 3 THEN {(num_bins + 1) // 2}
          ELSE {score if ascending else f"{num_bins + 1} - {score}"} END)::INT
    """


def frequency_score(count: str) -> str:
    """Build SQL that scores frequency using fixed thresholds."""
    return f"""
    CASE WHEN {count} >= 8 THEN 5 WHEN {count} >= 5 THEN 4 WHEN {count} >= 3 THEN 3
         ELSE nullif({count}, 0)::INT END
    """


def scored_buyers(measures_sql: str) -> str:
    """Build SQL to score and segment rows of ``scoring, user_id, Frequency, Monetary, Recency``."""
    return f"""
    WITH measures AS ({measures_sql}),
    edges AS (
        SELECT scoring, {scaled_edges("r", 5)} AS r_edges, {scaled_edges("m", 5)} AS m_edges
        FROM (SELECT scoring, list_sort(list(Recency)) AS r, list_sort(list(Monetary)) AS m
              FROM measures GROUP BY scoring)),
    scores AS (
        SELECT measures.*, {quantile_score("Recency", "r_edges", 5, ascending=False)} AS R_Score,
               {frequency_score("Frequency")} AS F_Score,
               {quantile_score("Monetary", "m_edges", 5)} AS M_Score
        FROM measures JOIN edges ON measures.scoring IS NOT DISTINCT FROM edges.scoring)
    SELECT *, (100 * R_Score + 10 * F_Score + M_Score)::TEXT AS RFM_Score,
           CASE WHEN R_Score <= 2 AND F_Score > 0 THEN if(F_Score > 2, 'At Risk', 'Hibernating')
                WHEN F_Score > 2
                    THEN if(least(R_Score, F_Score) > 3, 'Champions', 'Loyal Customers')
                WHEN R_Score > 3 AND F_Score = 1 THEN 'New Buyers'
                ELSE 'Need Attention' END AS Customer_Segment
    FROM scores
    """


def buyer_measures(events: str, snapshots_sql: str) -> str:
    """Build SQL for RFM measures per ``scoring, snapshot_at, lookback`` in ``snapshots_sql``."""
    return f"""
    SELECT scoring, user_id, count(DISTINCT session_id) AS Frequency,
           {total("cart_value_inr")} AS Monetary,
           {whole(DAY_MICROS, "max(event_timestamp)", "snapshot_at")} AS Recency
    FROM {events} JOIN ({snapshots_sql})
      ON event_timestamp >= snapshot_at - to_days(lookback) AND event_timestamp < snapshot_at
    WHERE {PAYMENT} AND user_id IS NOT NULL
    GROUP BY scoring, user_id, snapshot_at
    """


def latest_snapshot(events: str = "user_events") -> str:
    """Build SQL for the default snapshot: one day after the last event, with a 365-day lookback."""
    return f"""
    SELECT 0 AS scoring, max(event_timestamp) + INTERVAL 1 DAY AS snapshot_at, 365 AS lookback
    FROM {events}
    """


def customer_segments(events: str = "user_events") -> str:
    """Build SQL that derives the customer dimension from an event log."""
    scored_sql = scored_buyers(buyer_measures(events, latest_snapshot(events)))
    return f"SELECT * EXCLUDE (scoring) FROM ({scored_sql})"
