"""Low-cost approximate aggregations with bounded error, using sketches and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.functions.clock import date_of, month_of
from cartpath.functions.columns import zero_if_null, safe_divide, divide_or_zero
from cartpath.functions.stages import CART, PAYMENT, VIEW, is_any_stage, is_stage
from cartpath.operators.carts import abandoned_carts_by_month
from cartpath.operators.rfm import LOOKBACK_DAYS, compute_rfm_base
from cartpath.plans.literals import constant
from cartpath.plans.scratch import materialize

# HyperLogLog sketches of 2**bits registers have a standard error of about 1.04 / sqrt(2**bits):
# 0.4% for sessions and 0.8% for users.
SESSION_SKETCH_BITS = 16
USER_SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

_SAMPLE_BUCKETS = 1_000_000


def _build_hll_sketch(id_col: Column, bits: int) -> Column:
    # Hash the IDs first because HLL sketches ignore empty strings.
    return F.hll_sketch_agg(F.when(id_col.isNotNull(), F.xxhash64(id_col)), bits)


def _estimate_distinct_if(condition: Column, sketch: str) -> Column:
    return zero_if_null(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(condition, F.col(sketch))))
    )


def daily_session_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of session IDs per day and stage, at most 64 KiB each.

    Non-funnel events are grouped into a row with a null type and an empty sketch, so their date
    still appears in the output.
    """
    return (
        events.where(
            F.col("event_timestamp").isNotNull() & F.col("session_id").isNotNull()
        )
        .select(
            date_of("event_timestamp").alias("event_date"),
            F.when(is_any_stage(), F.col("event_type")).alias("event_type"),
            F.when(is_any_stage(), F.col("session_id")).alias("session_id"),
        )
        .groupBy("event_date", "event_type")
        .agg(
            _build_hll_sketch(F.col("session_id"), SESSION_SKETCH_BITS).alias(
                "sessions"
            )
        )
    )


def kpis_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate monthly session counts and conversion rate, plus a grand total with a null month."""
    month = month_of("event_date")
    counts = [
        _estimate_distinct_if(is_stage(VIEW), "sessions").alias("viewed_sessions"),
        _estimate_distinct_if(is_stage(CART), "sessions").alias("carted_sessions"),
        _estimate_distinct_if(is_stage(PAYMENT), "sessions").alias("paid_sessions"),
    ]
    monthly = sketches.groupBy(month.alias("event_month")).agg(*counts)
    return monthly.unionByName(
        sketches.agg(*counts), allowMissingColumns=True
    ).withColumn("conversion_rate", divide_or_zero("paid_sessions", "viewed_sessions"))


def estimate_active_users(events: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day active users and 30-day buyers for each date.

    Events are scanned once to build daily sketches. Only the sketches are replicated across the
    rolling windows.
    """
    user_id = F.col("user_id")
    day_offset = F.col("age")
    return (
        events.where(user_id.isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(date_of("event_timestamp").alias("day"))
        .agg(
            _build_hll_sketch(user_id, USER_SKETCH_BITS).alias("users"),
            _build_hll_sketch(
                F.when(is_stage(PAYMENT), user_id), USER_SKETCH_BITS
            ).alias("buyers"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("day", day_offset).alias("event_date"))
        .agg(
            *(
                _estimate_distinct_if(day_offset < days, "users").alias(
                    f"users_{days}d"
                )
                for days in (1, 7, 30)
            ),
            _estimate_distinct_if(day_offset < 30, "buyers").alias("buyers_30d"),
        )
        .where(F.col("users_1d") > 0)
    )


def estimate_monetary_scores(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Score each recent buyer's exact spend against approximate quintile boundaries."""
    buyers = materialize(
        compute_rfm_base(events, lookback_days).select("user_id", "Monetary")
    )
    quintiles = F.percentile_approx(
        "Monetary", [0.2, 0.4, 0.6, 0.8], PERCENTILE_ACCURACY
    )
    exceeded_cutoffs = F.filter(
        constant(buyers, quintiles), lambda x: x < F.col("Monetary")
    )
    return buyers.withColumn("M_Score", F.size(exceeded_cutoffs) + 1)


def estimate_lost_cart_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of abandoned cart value per month."""
    percentiles = (50, 90, 99)
    values = F.percentile_approx(
        "lost_value_inr", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        abandoned_carts_by_month(events)
        .groupBy("cart_month")
        .agg(
            F.count("*").alias("sessions"),
            *(
                values[i].alias(f"p{percentile}_inr")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all users with at least ``min_share`` of the rows, and none with less than half that.

    A fixed-size frequent-items sketch is built in one pass, so user IDs are never shuffled. The
    sketch is sized to keep the error of each estimate within a quarter of ``min_share``.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError(f"the share must lie between 0.0001 and 1, not {min_share}")
    k = int(2 / min_share)
    top_users = F.call_function(
        "approx_top_k", F.col("user_id"), F.lit(k), F.lit(10 * k)
    )
    return (
        events.where(F.col("user_id").isNotNull())
        .agg(top_users.alias("busiest"), F.count("*").alias("total_rows"))
        .select(F.inline("busiest").alias("user_id", "estimated_rows"), "total_rows")
        .select(
            "user_id",
            "estimated_rows",
            safe_divide("estimated_rows", "total_rows").alias("estimated_share"),
            "total_rows",
        )
        .where(F.col("estimated_share") >= 0.75 * min_share)
    )


def sample_sessions(
    events: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the sessions by hashing the session ID, keeping all their rows.

    No shuffle is needed, and a sampled session stays in the sample as the event log grows.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "session_id"), F.lit(_SAMPLE_BUCKETS))
    return events.where(
        F.col("session_id").isNotNull() & (bucket < fraction * _SAMPLE_BUCKETS)
    )
