"""Event sequence analysis within sessions: transitions, paths, loops and stage durations."""

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.clock import SECOND, elapsed, month_of
from cartpath.functions.columns import safe_divide, record
from cartpath.functions.money import total
from cartpath.functions.stages import (
    CART,
    CHECKOUT,
    PAYMENT,
    STAGES,
    VIEW,
    first_event_time,
    has_stage,
    is_any_stage,
    is_stage,
    stage_label,
    stage_number,
)
from cartpath.operators.ranking import compute_distribution, percentile
from cartpath.plans.ordered import with_running_totals
from cartpath.plans.scratch import materialize
from cartpath.plans.sizing import task_count_for_table
from cartpath.plans.skew import join_ignoring_duplicates
from cartpath.plans.successors import with_next_row

STAGE_LETTERS = "VCKP"


def next_event(events: DataFrame) -> DataFrame:
    """Return each event with the next event type in its session; duplicates are kept adjacent."""
    next_type = F.col("next.event_type").alias("next_event")
    return with_next_row(
        events, "session_id", ["event_timestamp", "event_id", "event_type"]
    ).select("event_id", "session_id", "event_timestamp", "event_type", next_type)


def audit_next_event_abandonment(events: DataFrame) -> DataFrame:
    """Summarize errors from flagging a cart as abandoned unless checkout or payment comes next."""
    looks_abandoned = is_stage(CART) & ~F.col("next_event").isin(
        CHECKOUT, PAYMENT
    ).eqNullSafe(True)
    carted = F.col("carted")
    flagged = F.col("flagged")
    paid = F.col("paid")
    return (
        next_event(events)
        .groupBy("session_id")
        .agg(
            has_stage(CART).alias("carted"),
            has_stage(PAYMENT).alias("paid"),
            F.bool_or(looks_abandoned).alias("flagged"),
        )
        .agg(
            F.count_if(carted).alias("carted_sessions"),
            F.count_if(flagged).alias("flagged_sessions"),
            F.count_if(flagged & paid).alias("flagged_paid_sessions"),
            F.count_if(carted & ~paid).alias("abandoned_sessions"),
            F.count_if(carted & ~paid & ~flagged).alias("missed_sessions"),
        )
        .withColumn(
            "false_alarm_rate", safe_divide("flagged_paid_sessions", "flagged_sessions")
        )
    )


def _sequence_stage_events(
    events: DataFrame, *extra_cols: str, tasks: int | None = None
) -> DataFrame:
    """Add ``next_stage_no`` to timestamped stage events, breaking ties by funnel order."""
    stage_events = events.where(
        is_any_stage()
        & F.col("session_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
    ).withColumn("stage_no", stage_number())
    ordered = with_next_row(
        stage_events, "session_id", ["event_timestamp", "stage_no", *extra_cols], tasks
    )
    return ordered.withColumn("next_stage_no", F.col("next.stage_no"))


def get_stage_steps(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deduplicate timestamped stage events per session, adding ``stage_no`` and ``next_stage_no``.

    Large sessions are split into chunks, numbered in order by ``piece``. If no session is split,
    repartitioning by session with the same number of ``tasks`` needs no additional shuffle.
    """
    current_step = F.struct("session_id", "event_timestamp", "stage_no")
    stage_events = _sequence_stage_events(events, tasks=tasks)
    return stage_events.where(~F.col("next").eqNullSafe(current_step)).drop("next")


def stage_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and sessions for each pair of stages, including ``Start`` and ``Exit``."""
    stage = stage_label("stage_no")
    next_stage = F.coalesce(stage_label("next_stage_no"), F.lit("Exit"))
    transition = record(from_stage=stage, to_stage=next_stage, times=F.col("times"))
    entry = record(from_stage="Start", to_stage=stage, times=1)
    # Each chunk aggregates to at most 20 transition types, so a whole session then fits in one task.
    session_window = Window.partitionBy("session_id").orderBy("first_at", "stage_no")
    from_stage_window = Window.partitionBy("from_stage")
    tasks = task_count_for_table(events)
    return (
        get_stage_steps(events, tasks)
        .groupBy("session_id", "piece", "stage_no", "next_stage_no")
        .agg(F.count("*").alias("times"), F.min("event_timestamp").alias("first_at"))
        .repartition(tasks, "session_id")
        .withColumn("opens", F.row_number().over(session_window) == 1)
        .groupBy("session_id", "stage_no", "next_stage_no")
        .agg(F.sum("times").alias("times"), F.bool_or("opens").alias("opens"))
        .select(
            F.inline(
                F.when(F.col("opens"), F.array(entry, transition)).otherwise(
                    F.array(transition)
                )
            )
        )
        .groupBy("from_stage", "to_stage")
        .agg(F.sum("times").alias("moves"), F.count("*").alias("sessions"))
        .withColumn(
            "move_share", safe_divide("moves", F.sum("moves").over(from_stage_window))
        )
    )


def _concat_ordered(text: Column, *order_by: str) -> Column:
    """Return an aggregate that concatenates a group's non-null strings, sorted by ``order_by``."""
    part = F.when(text.isNotNull(), F.struct(*order_by, text.alias("text")))
    return F.array_join(F.sort_array(F.collect_list(part))["text"], "")


def rank_session_paths(events: DataFrame) -> DataFrame:
    """Rank funnel paths such as ``VCVKP`` by session count.

    Consecutive repeats of a stage are collapsed before collection, and paths are built chunk by
    chunk, so the data held per session is bounded by the path length.
    """
    is_run_end = ~F.col("next_stage_no").eqNullSafe(F.col("stage_no"))
    letter = F.when(is_run_end, F.get(F.lit(list(STAGE_LETTERS)), F.col("stage_no")))
    max_cart_value = F.max("cart_value_inr").alias("cart_value_inr")
    paths = (
        _sequence_stage_events(events, "cart_value_inr")
        .groupBy("session_id", "piece")
        .agg(
            _concat_ordered(letter, "event_timestamp", "stage_no").alias("letters"),
            max_cart_value,
        )
        .groupBy("session_id")
        .agg(_concat_ordered(F.col("letters"), "piece").alias("path"), max_cart_value)
        .groupBy("path")
        .agg(
            F.count("*").alias("sessions"),
            total("cart_value_inr").alias("cart_value_inr"),
        )
        .withColumns({"rarity": -F.col("sessions"), "paths": F.lit(1)})
    )
    return with_running_totals(paths, ["rarity", "path"], ["paths", "sessions"]).select(
        "path",
        "sessions",
        safe_divide("sessions", "sessions_overall").alias("session_share"),
        "cart_value_inr",
        (F.col("paths_before") + 1).alias("path_rank"),
    )


def flag_browsing_loops(events: DataFrame) -> DataFrame:
    """Return sessions with a timestamped cart event, flagging browsing loops in ``looped``.

    A loop is a view after the first cart event and before the first checkout, if there is one.
    """
    session_events = events.where(F.col("session_id").isNotNull())
    carts = materialize(
        session_events.groupBy("session_id")
        .agg(
            first_event_time(CART).alias("carted_at"),
            first_event_time(CHECKOUT).alias("checkout_at"),
            F.max(stage_number()).alias("furthest"),
            has_stage(PAYMENT).alias("paid"),
            F.max("cart_value_inr").alias("cart_value"),
        )
        .where(F.col("carted_at").isNotNull())
    )
    event_time = F.col("event_timestamp")
    checkout_at = F.col("checkout_at")
    views = session_events.where(is_stage(VIEW)).select("session_id", event_time)
    loops = (
        join_ignoring_duplicates(views, carts, ["session_id"])
        .where(
            (event_time > F.col("carted_at"))
            & (checkout_at.isNull() | (event_time < checkout_at))
        )
        .select("session_id", F.lit(True).alias("looped"))
        .distinct()
    )
    return carts.join(loops, "session_id", "left").fillna({"looped": False})


def browsing_loop_impact(events: DataFrame) -> DataFrame:
    """Compare conversion and lost GMV for cart sessions with and without a browsing loop."""
    global_window = Window.partitionBy()
    return (
        flag_browsing_loops(events)
        .groupBy("looped")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("paid").alias("paid_sessions"),
            total(F.when(~F.col("paid"), F.col("cart_value"))).alias("lost_gmv_inr"),
        )
        .select(
            "looped",
            "sessions",
            "paid_sessions",
            safe_divide("paid_sessions", "sessions").alias("conversion_rate"),
            safe_divide(
                "paid_sessions", F.sum("paid_sessions").over(global_window)
            ).alias("share_of_paid"),
            "lost_gmv_inr",
        )
    )


def stage_durations(events: DataFrame) -> DataFrame:
    """Compute the exact mean, median, p90 and max duration between consecutive stages by month."""
    intervals = [
        record(
            from_stage=stage,
            began=first_event_time(stage),
            ended=first_event_time(next_stage),
        )
        for stage, next_stage in pairwise(STAGES)
    ]
    durations = (
        events.where(is_any_stage() & F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.array(*intervals).alias("legs"))
        .select(F.inline("legs"))
        .where(F.col("ended") >= F.col("began"))
        .select(
            month_of("began").alias("stage_month"),
            "from_stage",
            elapsed("began", "ended", SECOND).alias("seconds"),
        )
    )
    group_cols = ["stage_month", "from_stage"]
    total_seconds = F.sum(F.col("seconds").cast("decimal(18,0)") * F.col("rows"))
    return (
        compute_distribution(durations, "seconds", group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("sessions"),
            safe_divide(total_seconds, F.sum("rows")).alias("mean_seconds"),
            percentile("seconds", Fraction(1, 2)).alias("median_seconds"),
            percentile("seconds", Fraction(9, 10)).alias("p90_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
