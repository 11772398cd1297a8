"""Data quality rules for the event fact table, and the impact of violations on metrics."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cartpath.functions.clock import MICROSECOND, SECOND, date_of, elapsed, since_epoch
from cartpath.functions.columns import (
    first_match,
    explode_structs,
    zero_if_null,
    record,
)
from cartpath.functions.money import total
from cartpath.functions.stages import (
    CART,
    PAYMENT,
    is_any_stage,
    is_stage,
    normalize_event_type,
)
from cartpath.operators.funnel import (
    funnel_counts,
    session_stage_flags,
    stage_flags,
    with_conversion_pct,
)
from cartpath.operators.visitors import detect_bot_sessions
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import find_hot_keys, lookup_join, repeat_rows
from cartpath.schemas import (
    AMOUNT,
    EVENT_FACT,
    EVENT_TEXT_LIMITS,
    TEXT,
    TIMESTAMP,
    TOTAL,
)

# Maximum size, in 64-bit words, of the broadcast bitmap that flags duplicate event ids.
BITMAP_WORDS = 1 << 20


def conform_events(events: DataFrame, *more: Column | str) -> DataFrame:
    """Cast events to the event fact schema and append the extra columns in ``more``.

    Values that fail the cast become null. A missing ``cart_value_inr`` column defaults to 0.
    """
    if "cart_value_inr" not in events.columns:
        events = events.withColumn("cart_value_inr", F.lit(0))
    typed_cols = [F.col(field.name).try_cast(field.dataType) for field in EVENT_FACT]
    return events.select(*typed_cols, *more)


def rejection_reason() -> Column:
    """Return the first validation rule a row fails, or null. Unknown event types are allowed."""
    rules = []
    for name, limit in EVENT_TEXT_LIMITS.items():
        length = zero_if_null(F.length(name))
        rules += [
            (length == 0, f"missing {name}"),
            (length > limit, f"{name} too long"),
        ]
    return first_match(
        [*rules, (F.col("event_timestamp").isNull(), "no valid event_timestamp")]
    )


def validate_events(*logs: DataFrame) -> DataFrame:
    """Conform and union event logs, adding each row's first rejection ``reason`` (null if valid).

    A null amount becomes 0, whereas an amount that fails the cast is rejected. Among valid rows
    with the same event id, only the first received is accepted, with ties broken by the smallest
    values. Accepted rows therefore have unique ids and no nulls. Extra columns pass through.

    Valid rows whose id is known to be unique are neither shuffled nor materialized. The trade-off
    is that the logs are scanned more than once, so they must be deterministic.
    """
    checked_df = reduce(DataFrame.unionByName, map(_apply_row_rules, logs))
    flagged_df = _flag_duplicate_candidates(checked_df)
    is_accepted = F.col("reason").isNull() & ~F.col("_may_repeat")
    accepted_df = flagged_df.where(is_accepted).withColumn(
        "reason", F.lit(None).cast(TEXT)
    )
    suspect_df = flagged_df.where(~is_accepted).select(*checked_df.columns)
    return accepted_df.select(*checked_df.columns).unionByName(
        _flag_duplicates(suspect_df)
    )


def _flag_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Add ``_may_repeat``, which is true for every event id shared by multiple valid rows.

    Hash collisions in the bitmap cause a few false positives. These add work but do not affect
    the result.
    """
    id_hash = F.xxhash64("event_id")

    def word_index(hash_col: Column) -> Column:
        return F.pmod(F.shiftright(hash_col, 6), F.lit(BITMAP_WORDS))

    def bit_mask(hash_col: Column) -> Column:
        bit_offset = F.pmod(hash_col, F.lit(64)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)

    bitmap = materialize(
        df.where(F.col("reason").isNull())
        .groupBy(id_hash.alias("hash"))
        .count()
        .where(F.col("count") > 1)
        .groupBy(word_index(F.col("hash")).alias("_word"))
        .agg(F.bit_or(bit_mask(F.col("hash"))).alias("_bits"))
    )
    return (
        df.withColumn("_word", word_index(id_hash))
        .join(F.broadcast(bitmap), "_word", "left")
        .withColumn(
            "_may_repeat", zero_if_null("_bits").bitwiseAND(bit_mask(id_hash)) != 0
        )
    )


def _flag_duplicates(df: DataFrame) -> DataFrame:
    """Set a rejection reason on all but the first valid row for each event id."""
    received_cols = [name for name in df.columns if name == "received_at"]
    sort_key = F.struct(
        *received_cols, *df.drop("event_id", "reason", *received_cols).columns
    )
    row_counts = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("_copies")))
    duplicate_ids = (
        row_counts.where(F.col("reason").isNull())
        .groupBy("event_id")
        .agg(F.min(sort_key).alias("_winner"), F.sum("_copies").alias("_rivals"))
        .where(F.col("_rivals") > 1)
    )
    joined_df = lookup_join(row_counts, duplicate_ids, ["event_id"], "left")
    flagged_df = joined_df.withColumn("_lost", sort_key != F.col("_winner")).drop(
        "_winner"
    )
    # Materialize so that each pass over the result does not run the join twice.
    expanded_df = repeat_rows(materialize(flagged_df), "_copies")
    is_duplicate = F.col("_lost") | (F.col("copy_no") > 1)
    reason = F.coalesce("reason", F.when(is_duplicate, "repeated event_id"))
    return expanded_df.withColumn("reason", reason).select(*df.columns)


def _apply_row_rules(log: DataFrame) -> DataFrame:
    amount = F.col("cart_value_inr")
    has_amount = amount.isNotNull() if "cart_value_inr" in log.columns else F.lit(False)
    cast_failed = F.col("_was_given") & amount.isNull()
    validated_cols = {
        "cart_value_inr": F.when(~cast_failed, zero_if_null(amount).cast(AMOUNT)),
        "reason": F.coalesce(
            rejection_reason(), F.when(cast_failed, "no valid cart_value_inr")
        ),
    }
    extra_cols = log.drop(*EVENT_FACT.names).columns
    conformed_df = conform_events(log, *extra_cols, has_amount.alias("_was_given"))
    return conformed_df.withColumns(validated_cols).drop("_was_given")


def event_contract_audit(events: DataFrame) -> DataFrame:
    """Count the rows that violate each rule of the event fact contract, in a single scan."""
    checks = {("missing", name): F.col(name).isNull() for name in EVENT_FACT.names}
    checks |= {
        ("too_long", name): F.length(name) > n for name, n in EVENT_TEXT_LIMITS.items()
    }
    checks["unknown_stage", "event_type"] = ~is_any_stage()
    counts = {rule: F.count_if(is_violation) for rule, is_violation in checks.items()}
    counts["duplicate_key", "event_id"] = F.count("event_id") - F.countDistinct(
        "event_id"
    )
    results = [
        record(
            rule_name=rule,
            column_name=name,
            violations=count,
            rows_checked=F.count("*"),
        )
        for (rule, name), count in counts.items()
    ]
    return events.select(explode_structs(results))


def control_totals(rows: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count and control total of each column.

    The control total is a checksum for detecting lost values. It sums numbers by value, strings
    by length and timestamps as whole seconds since the Unix epoch.
    """

    def build_cell(field: StructField) -> Column:
        value = weight = F.col(field.name)
        if field.dataType == TEXT:
            weight = F.length(value)
        elif field.dataType == TIMESTAMP:
            weight = F.floor(since_epoch(value).cast(TOTAL) / (SECOND // MICROSECOND))
        return record(
            column_name=field.name, value=value.cast(TEXT), weight=weight.cast(TOTAL)
        )

    def build_column_stats(name: str) -> Column:
        def sum_for_column(amount: Column) -> Column:
            return zero_if_null(F.sum(F.when(F.col("column_name") == name, amount)))

        count = F.col("count")
        is_null = F.col("value").isNull()
        return record(
            column_name=name,
            row_count=sum_for_column(count),
            null_count=sum_for_column(F.when(is_null, count)),
            distinct_values=sum_for_column((~is_null).cast("long")),
            control_total=sum_for_column(count * F.col("weight")).cast("decimal(38,2)"),
        )

    unpivoted_df = rows.select(
        explode_structs([build_cell(field) for field in rows.schema])
    )
    value_counts = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    return value_counts.select(
        explode_structs([build_column_stats(name) for name in rows.columns])
    )


def _deduplicate_deliveries(
    deliveries: DataFrame, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    payload_cols = [
        name for name in deliveries.columns if name not in ("event_id", "received_at")
    ]
    return (
        deliveries.groupBy("event_id")
        .agg(agg_fn(F.struct("received_at", *payload_cols)).alias("winner"))
        .select("event_id", "winner.*")
        .select(*deliveries.columns)
    )


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the last row received per event, breaking ties by greatest values in column order."""
    return _deduplicate_deliveries(deliveries, F.max)


def earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first row received per event, breaking ties by smallest values in column order."""
    return _deduplicate_deliveries(deliveries, F.min)


def repeated_payments(events: DataFrame) -> DataFrame:
    """Return sessions with multiple payment rows, along with the excess amount and the cause."""
    row_count = F.col("payment_rows")
    event_count = F.col("payment_events")
    amount = zero_if_null("cart_value_inr").cast(AMOUNT)
    cause = first_match(
        [(event_count == 1, "redelivered"), (event_count == row_count, "paid_again")],
        "both",
    )
    return (
        events.where(is_stage(PAYMENT) & F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count("*").alias("payment_rows"),
            F.countDistinct("event_id").alias("payment_events"),
            total(amount).alias("counted_inr"),
            (F.sum(amount) - F.max(amount)).cast(TOTAL).alias("excess_inr"),
        )
        .where(row_count > 1)
        .withColumn("cause", cause)
    )


def late_arrival_impact(deliveries: DataFrame) -> DataFrame:
    """Compare each day's metrics as of midnight with the final ones that include late events."""
    is_late = date_of("received_at") > date_of("event_timestamp")

    def aggregate_outcome(in_scope: Column) -> Column:
        paid = F.bool_or(in_scope & is_stage(PAYMENT))
        abandoned = F.bool_or(in_scope & is_stage(CART)) & ~paid
        return record(
            paid=paid,
            lost=F.when(abandoned, F.max(F.when(in_scope, F.col("cart_value_inr")))),
        )

    return (
        deliveries.where(F.col("event_timestamp").isNotNull())
        .groupBy(date_of("event_timestamp").alias("event_date"), "session_id")
        .agg(
            F.count("*").alias("event_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.max(elapsed("event_timestamp", "received_at", SECOND)).alias("delay"),
            aggregate_outcome(~is_late).alias("first"),
            aggregate_outcome(F.lit(True)).alias("final"),
        )
        .groupBy("event_date")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.greatest(F.max("delay"), F.lit(0)).alias("max_delay_seconds"),
            F.count_if("first.paid").alias("first_paid_sessions"),
            F.count_if("final.paid").alias("final_paid_sessions"),
            total("first.lost").alias("first_lost_gmv_inr"),
            total("final.lost").alias("final_lost_gmv_inr"),
        )
    )


def funnel_after_cleaning(deliveries: DataFrame) -> DataFrame:
    """Compute the overall funnel after each of four cumulative cleaning steps.

    Step 0 is the raw log, 1 deduplicates to each event's latest delivery, 2 normalizes event types
    and 3 excludes bot sessions. Steps 1 to 3 share one pass over the deduplicated events.
    """
    bots = detect_bot_sessions(deliveries).select(
        "session_id", F.lit(True).alias("automated")
    )
    sessions = (
        latest_deliveries(deliveries.select(*EVENT_FACT.names, "received_at"))
        .withColumn("repaired", normalize_event_type())
        .groupBy("session_id", "user_id")
        .agg(
            F.struct(*stage_flags("event_type")).alias("as_written"),
            F.struct(*stage_flags("repaired")).alias("repaired"),
            F.max("cart_value_inr").alias("final_cart_value"),
        )
    )
    hot_keys = find_hot_keys(deliveries, ["session_id"])
    last_step = F.when(F.col("automated"), 2).otherwise(3)
    flags = F.when(F.col("step_no") == 1, F.col("as_written")).otherwise(
        F.col("repaired")
    )
    cleaned_sessions = (
        lookup_join(sessions, materialize(bots), ["session_id"], "left", hot=hot_keys)
        .withColumn("step_no", F.explode(F.sequence(F.lit(1), last_step)))
        .withColumn("flags", flags)
        .select("step_no", "session_id", "flags.*", "final_cart_value")
    )
    raw_sessions = session_stage_flags(deliveries).withColumn("step_no", F.lit(0))
    sessions_by_step = raw_sessions.select(*cleaned_sessions.columns).unionByName(
        cleaned_sessions
    )
    steps = deliveries.sparkSession.range(4).select(
        F.col("id").cast("int").alias("step_no")
    )
    funnels = F.broadcast(
        with_conversion_pct(funnel_counts(sessions_by_step, ["step_no"]))
    )
    return steps.join(funnels, "step_no", "left").fillna({"total_sessions": 0})
