"""Backfill a funnel event log for a shop that recorded only orders and session summaries.

A session summary holds the user, start time, furthest stage (``reach_stage``, 0 to 3), cart value
and whether the user returned to browsing after adding to the cart (``non_linear``).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.functions.clock import MINUTE
from cartpath.functions.columns import (
    ColumnOrName,
    as_column,
    zero_if_null,
    safe_divide,
)
from cartpath.functions.stages import (
    CART,
    CHECKOUT,
    CHECKOUT_NO,
    PAYMENT,
    PAYMENT_NO,
    STAGES,
    VIEW,
    VIEW_NO,
)
from cartpath.operators.orders import order_span
from cartpath.plans.ordered import with_running_totals, with_global_row_number
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import find_hot_keys, repeat_rows
from cartpath.schemas import AMOUNT, EVENT_FACT, SESSION_SUMMARIES

# Starting sequence numbers for backfilled session ids and event ids.
FIRST_SESSION_NO = 800_001
FIRST_EVENT_NO = 900_000

# Typical fraction of all sessions that end without a payment.
BENCHMARK_ABANDONMENT = 0.70

NON_LINEAR_PATH = (VIEW, CART, VIEW, CHECKOUT, PAYMENT)


def orders_to_sessions(
    orders: DataFrame, non_linear: Column | bool = False
) -> DataFrame:
    """Convert each order to a paid session summary, using the order's id and timestamp."""
    return orders.select(
        F.col("order_id").alias("session_id"),
        "user_id",
        F.col("order_timestamp").alias("base_ts"),
        F.col("transaction_amount_inr").alias("cart_value"),
        F.lit(PAYMENT_NO).alias("reach_stage"),
        F.lit(non_linear).alias("non_linear"),
    )


def _is_unpaid_session() -> Column:
    return F.col("reach_stage").between(VIEW_NO, CHECKOUT_NO)


def _normalize_sessions(sessions: DataFrame) -> DataFrame:
    """Zero the cart value of view-only sessions; clear ``non_linear`` if checkout is not reached."""
    stage = F.col("reach_stage")
    cart_value = F.when(stage == VIEW_NO, F.lit(0).cast(AMOUNT)).otherwise(
        F.col("cart_value")
    )
    has_loop = F.col("non_linear").eqNullSafe(True) & (stage >= CHECKOUT_NO)
    return sessions.withColumns({"cart_value": cart_value, "non_linear": has_loop})


def combine_sessions(paid: DataFrame, unpaid: DataFrame | None) -> DataFrame:
    """Union paid sessions with the unpaid ones that end at a pre-payment stage, then normalize."""
    sessions = paid.select(*SESSION_SUMMARIES.names)
    if unpaid is not None:
        sessions = sessions.unionByName(
            unpaid.where(_is_unpaid_session()).select(*sessions.columns)
        )
    return _normalize_sessions(sessions)


def compute_event_timestamp(
    start: ColumnOrName, step: ColumnOrName, gap_minutes: Column | int
) -> Column:
    """Compute a step's timestamp as the session start plus the gaps after all earlier steps.

    ``gap_minutes`` is either a constant or an array of per-step gaps. Missing, null or negative
    array entries default to one minute.
    """
    start, step = as_column(start), as_column(step)
    if isinstance(gap_minutes, int):
        return start + F.lit(gap_minutes * MINUTE) * step
    offset_minutes = F.lit(0).cast("long")
    for gap_index in range(len(NON_LINEAR_PATH) - 1):
        gap = F.get(gap_minutes, gap_index)
        offset_minutes += F.when(step <= gap_index, 0).when(gap >= 0, gap).otherwise(1)
    return start + F.lit(MINUTE) * offset_minutes


def _step_count() -> Column:
    return F.col("reach_stage") + 1 + F.col("non_linear").cast("int")


def _explode_steps(
    sessions: DataFrame, gap_minutes: Column | int, *extra_cols: Column
) -> DataFrame:
    path = F.when(F.col("non_linear"), F.lit(list(NON_LINEAR_PATH))).otherwise(
        F.lit(list(STAGES))
    )
    steps = F.posexplode(F.slice(path, 1, _step_count())).alias("step", "event_type")
    return sessions.select("*", steps).select(
        "session_id",
        "step",
        "user_id",
        compute_event_timestamp("base_ts", "step", gap_minutes).alias(
            "event_timestamp"
        ),
        "event_type",
        F.col("cart_value").alias("cart_value_inr"),
        *extra_cols,
    )


def expand_sessions(sessions: DataFrame, gap_minutes: Column | int = 1) -> DataFrame:
    """Explode each summary into one to five timestamped events, dropping invalid stages."""
    valid = _normalize_sessions(
        sessions.where(F.col("reach_stage").between(VIEW_NO, PAYMENT_NO))
    )
    return _explode_steps(valid, gap_minutes)


def assign_sequential_ids(
    df: DataFrame, order_by: list[str], name: str, prefix: str, start: int
) -> DataFrame:
    """Set column ``name`` to consecutive ids such as ``SES_800001``, ordered by ``order_by``."""
    numbered = with_global_row_number(df, order_by, "_number", start)
    new_id = F.concat(F.lit(prefix), F.col("_number").cast("string"))
    return numbered.withColumn(name, new_id).drop("_number")


def sort_events(events: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` ordered by session id string, time, event id, then other columns.

    Nulls sort first. Duplicate rows are collapsed for the sort and get consecutive positions.
    """
    order_by = list(dict.fromkeys(["session_id", "event_timestamp", *EVENT_FACT.names]))
    with_offsets = with_running_totals(
        events.groupBy(*order_by).count(), order_by, ["count"]
    )
    position = F.col("count_before") + F.col("copy_no")
    return repeat_rows(with_offsets, "count").select(
        *EVENT_FACT.names, position.alias("position")
    )


def build_event_log(
    orders: DataFrame,
    unpaid_sessions: DataFrame | None = None,
    non_linear: Column | bool = False,
    gap_minutes: int = 1,
) -> DataFrame:
    """Build the event fact table from orders and, optionally, unpaid sessions.

    Paid sessions are numbered first, and events follow the lexicographic order of the new session
    ids. Only sessions are sorted: an event's offset is its step plus earlier sessions' event counts.
    """
    sessions = combine_sessions(orders_to_sessions(orders, non_linear), unpaid_sessions)
    # The content hash keeps the numbering deterministic even with duplicate order ids.
    sort_keys = {
        "_unpaid": _is_unpaid_session(),
        "_content": F.xxhash64(*sessions.columns),
    }
    sessions = sessions.withColumns(sort_keys)
    order_by = ["_unpaid", "session_id", "_content"]
    if find_hot_keys(orders, ["order_id"]):
        # A sort cannot split equal keys across partitions, so add a tiebreaker for hot order ids.
        sessions = materialize(
            sessions.withColumn("_copy", F.monotonically_increasing_id())
        )
        order_by.append("_copy")
    with_ids = assign_sequential_ids(
        sessions, order_by, "session_id", "SES_", FIRST_SESSION_NO
    )
    with_offsets = with_running_totals(
        with_ids.withColumn("steps", _step_count()), ["session_id"], ["steps"]
    )
    event_no = FIRST_EVENT_NO + F.col("steps_before") + F.col("step")
    event_id = F.concat(F.lit("EVT_"), event_no.cast("string")).alias("event_id")
    return _explode_steps(with_offsets, gap_minutes, event_id).select(*EVENT_FACT.names)


def compute_backfill_size(
    orders: DataFrame, unpaid_sessions: DataFrame | None = None
) -> DataFrame:
    """Return one row with a backfill's ``events`` and ``sessions`` counts, without building it."""
    sessions = combine_sessions(orders_to_sessions(orders), unpaid_sessions)
    return sessions.agg(
        zero_if_null(F.sum(_step_count())).alias("events"),
        F.count("*").alias("sessions"),
    )


def implied_unpaid_sessions(
    order_count: ColumnOrName, abandonment_rate: float = BENCHMARK_ABANDONMENT
) -> Column:
    """Estimate the unpaid session count from the order count and the session abandonment rate."""
    if not 0 <= abandonment_rate < 1:
        raise ValueError(
            f"the abandonment rate must lie in [0, 1), not {abandonment_rate}"
        )
    unpaid_share = Fraction(abandonment_rate).limit_denominator()
    odds = unpaid_share / (1 - unpaid_share)
    return F.rint(as_column(order_count) * odds.numerator / odds.denominator).cast(
        "long"
    )


def order_calibration(
    orders: DataFrame,
    unpaid_sessions: DataFrame,
    abandonment_rate: float = BENCHMARK_ABANDONMENT,
) -> DataFrame:
    """Return one row comparing benchmark-implied and supplied unpaid sessions to size a backfill."""
    session_counts = {
        "implied_unpaid_sessions": implied_unpaid_sessions(
            "order_count", abandonment_rate
        ),
        "supplied_unpaid_sessions": unpaid_sessions.agg(
            F.count_if(_is_unpaid_session())
        ).scalar(),
    }
    supplied = F.col("supplied_unpaid_sessions")
    return (
        order_span(orders)
        .withColumns(session_counts)
        .withColumn(
            "supplied_abandonment_rate",
            safe_divide(supplied, supplied + F.col("order_count")),
        )
    )
