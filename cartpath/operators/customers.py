"""Customer analytics: buyer profiles, purchase frequency, retention and revenue concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.calendar import month_index
from cartpath.functions.clock import DAY, elapsed, month_of
from cartpath.functions.columns import first_match, zero_if_null, safe_divide, record
from cartpath.functions.money import total
from cartpath.functions.segments import UNSCORED, segment_or_unscored, threshold_score
from cartpath.functions.stages import CART, PAYMENT, has_stage, is_stage
from cartpath.operators.kpis import kpis_by_user_attribute
from cartpath.operators.rfm import filter_by_stage, segment_counts
from cartpath.operators.segment_changes import compute_monthly_segments
from cartpath.plans.literals import constant
from cartpath.plans.ordered import with_running_totals
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import lookup_join
from cartpath.schemas import TOTAL

# A buyer gets the first tier whose percentage exceeds the revenue share of all higher spenders.
REVENUE_TIERS = {"A": 80, "B": 95, "C": 100}


def distinct_buyers(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null user IDs in ``orders``."""
    return orders.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def buyer_directory(main_orders: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Return each buyer's distinct order count per shop and overall first and last order times."""

    def tag_source(orders: DataFrame, in_main_shop: bool) -> DataFrame:
        source_flag = F.lit(in_main_shop).alias("in_main_shop")
        return orders.select("user_id", "order_id", "order_timestamp", source_flag)

    return (
        tag_source(main_orders, True)
        .unionByName(tag_source(store_orders, False))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "in_main_shop", "order_id")
        .agg(
            F.min("order_timestamp").alias("first"),
            F.max("order_timestamp").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            F.count_if("in_main_shop").alias("main_order_count"),
            F.count_if(~F.col("in_main_shop")).alias("store_order_count"),
            F.min("first").alias("first_order_at"),
            F.max("last").alias("last_order_at"),
        )
    )


def get_primary_states(customers: DataFrame) -> DataFrame:
    """Return each customer's most frequent delivery state, breaking ties alphabetically."""
    most_frequent = F.min(
        record(shortfall=-F.col("count"), state=F.col("customer_state"))
    )
    return (
        customers.dropna(subset=["customer_unique_id", "customer_state"])
        .groupBy(F.col("customer_unique_id").alias("user_id"), "customer_state")
        .count()
        .groupBy("user_id")
        .agg(most_frequent["state"].alias("customer_state"))
    )


def kpis_by_segment(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute dashboard KPIs and customer counts for each segment in the customer dimension."""
    kpis = kpis_by_user_attribute(events, customers, "Customer_Segment", UNSCORED)
    segment_sizes = F.broadcast(segment_counts(customers))
    return kpis.join(segment_sizes, "Customer_Segment", "left").select(
        "Customer_Segment",
        zero_if_null("customers").alias("customers"),
        *kpis.columns[1:]
    )


def kpis_by_prior_segment(events: DataFrame) -> DataFrame:
    """Compute monthly dashboard KPIs by each user's segment as of the start of the month."""
    segments = compute_monthly_segments(events).withColumnsRenamed(
        {"month": "event_month", "Customer_Segment": "prior_segment"}
    )
    dated_df = events.where(F.col("event_timestamp").isNotNull()).withColumn(
        "event_month", month_of("event_timestamp")
    )
    return kpis_by_user_attribute(
        dated_df, segments, "prior_segment", UNSCORED, ["event_month"]
    )


def customer_funnel_profile(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return session counts, lost and completed GMV, and segment per user, including non-buyers."""
    has_session_id = F.col("session_id").isNotNull()
    carted = has_session_id & F.col("carted")
    paid = has_session_id & F.col("paid")
    profiles = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(
            has_stage(CART).alias("carted"),
            has_stage(PAYMENT).alias("paid"),
            F.max("cart_value_inr").alias("cart_value"),
            F.sum(F.when(is_stage(PAYMENT), F.col("cart_value_inr"))).alias(
                "paid_value"
            ),
            F.max("event_timestamp").alias("last_seen_at"),
        )
        .groupBy("user_id")
        .agg(
            F.count("session_id").alias("sessions"),
            F.count_if(carted).alias("carted_sessions"),
            F.count_if(paid).alias("paid_sessions"),
            F.count_if(carted & ~paid).alias("abandoned_sessions"),
            total(F.when(carted & ~paid, F.col("cart_value"))).alias("lost_gmv_inr"),
            total("paid_value").alias("completed_gmv_inr"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    segments = customers.select("user_id", "Customer_Segment")
    return profiles.join(segments, "user_id", "left").withColumn(
        "Customer_Segment", segment_or_unscored("Customer_Segment")
    )


def purchase_frequency_distribution(orders: DataFrame) -> DataFrame:
    """Return the distribution of customers by order count, with each count's frequency score."""
    # Distinct counts sum to at most n orders, so these global windows see under sqrt(2n) rows.
    cumulative_customers = F.sum("customers").over(Window.orderBy("order_count"))
    total_customers = F.sum("customers").over(Window.partitionBy())
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.countDistinct("order_id").alias("order_count"))
        .groupBy("order_count")
        .agg(F.count("*").alias("customers"))
        .withColumns(
            {
                "customer_share": safe_divide("customers", total_customers),
                "cumulative_share": safe_divide(cumulative_customers, total_customers),
                "F_Score": threshold_score("order_count"),
            }
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention and GMV for cohorts defined by month of first payment."""
    # Both windows run over data already aggregated to one row per month in each partition.
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    months_since = month_index("month") - month_index("cohort_month")
    return (
        filter_by_stage(events)
        .dropna(subset=["user_id", "event_timestamp"])
        .groupBy("user_id", month_of("event_timestamp").alias("month"))
        .agg(F.sum("cart_value_inr").alias("spend"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), total("spend").alias("gmv_inr"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention_rate"),
            "gmv_inr",
            F.sum("gmv_inr")
            .over(cohort_window)
            .cast(TOTAL)
            .alias("cumulative_gmv_inr"),
        )
    )


def repurchase_curve(orders: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for days from first order to first repeat order.

    Buyers with no repeat order are censored at the latest order timestamp in the table.
    """
    ts = F.col("order_timestamp")
    valid_df = orders.select("user_id", "order_id", ts).dropna(
        subset=["user_id", "order_timestamp"]
    )
    observation_end = constant(valid_df, F.max(ts))
    first_orders = valid_df.groupBy("user_id").agg(F.min(ts).alias("first_at"))
    daily_counts = (
        lookup_join(valid_df, first_orders, ["user_id"])
        .groupBy("user_id", "first_at")
        .agg(F.min(F.when(ts > F.col("first_at"), ts)).alias("again_at"))
        .groupBy(
            elapsed("first_at", F.coalesce("again_at", observation_end), DAY).alias(
                "day_no"
            )
        )
        .agg(F.count("*").alias("leaving"), F.count("again_at").alias("returned"))
    )
    # The global windows below see at most one row per day of the observation period.
    at_risk = F.sum("leaving").over(Window.orderBy(F.desc("day_no")))
    survival = F.product(1 - safe_divide("returned", "at_risk")).over(
        Window.orderBy("day_no")
    )
    return daily_counts.withColumn("at_risk", at_risk).select(
        "day_no",
        "at_risk",
        "returned",
        (F.col("leaving") - F.col("returned")).alias("censored"),
        survival.alias("not_returned_share"),
    )


def revenue_concentration(events: DataFrame) -> DataFrame:
    """Rank buyers by lifetime spend and assign ABC tiers by higher spenders' share of revenue."""
    buyers = materialize(
        filter_by_stage(events)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(total("cart_value_inr").alias("spend_inr"))
        .where(F.col("spend_inr") > 0)
    )
    spend_levels = (
        buyers.groupBy("spend_inr")
        .agg(F.count("*").alias("buyers"), total("spend_inr").alias("revenue"))
        .withColumn("shortfall", -F.col("spend_inr"))
    )
    preceding_revenue = F.col("revenue_before").cast(TOTAL)
    total_revenue = F.col("revenue_overall").cast(TOTAL)

    def is_below_cutoff(percent: int) -> Column:
        return preceding_revenue * 100 < total_revenue * percent

    tier = first_match(
        (is_below_cutoff(percent), name) for name, percent in REVENUE_TIERS.items()
    )
    rankings = with_running_totals(
        spend_levels, ["shortfall"], ["buyers", "revenue"]
    ).select(
        "spend_inr",
        (F.col("buyers_before") + 1).alias("spend_rank"),
        safe_divide(preceding_revenue + F.col("revenue"), total_revenue).alias(
            "cumulative_share"
        ),
        tier.alias("tier"),
    )
    return lookup_join(buyers, rankings, ["spend_inr"]).select(
        "user_id", *rankings.columns
    )
