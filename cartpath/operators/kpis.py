"""Dashboard KPIs, overall and per slice.

These deliberately differ from the headline funnel. Sessions are keyed by session id alone, rates
are fractions that default to zero on a zero denominator, and each slice uses only its own rows:
when grouped by day, a cart paid after midnight counts as abandoned on the first day.

Events are pre-aggregated to one fact row per slice and session. Counting those rows gives
exact distinct counts with a single large shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.clock import date_of, month_of
from cartpath.functions.columns import (
    first_match,
    explode_structs,
    divide_or_zero,
    record,
)
from cartpath.functions.money import format_crore, total
from cartpath.functions.stages import CART, PAYMENT, VIEW, has_stage, is_stage
from cartpath.plans.skew import find_hot_keys, lookup_join

# Aggregate function used to merge the partial results of each session fact.
_FACT_AGGREGATORS = {
    "viewed": F.bool_or,
    "carted": F.bool_or,
    "paid": F.bool_or,
    "cart_value": F.max,
    "paid_value": F.sum,
}
_COUNT_COLUMNS = ("viewed_sessions", "carted_sessions", "paid_sessions")
_AMOUNT_COLUMNS = ("lost_gmv_inr", "completed_gmv_inr")


def aggregate_session_facts(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    value_filter: Column | bool = True,
) -> DataFrame:
    """Aggregate stage flags, amount paid and max cart value per slice and session.

    Only rows matching ``value_filter`` contribute to the cart value.
    """
    keys = dict.fromkeys([*group_cols, "session_id"])
    return events.groupBy(*keys).agg(
        has_stage(VIEW).alias("viewed"),
        has_stage(CART).alias("carted"),
        has_stage(PAYMENT).alias("paid"),
        F.max(F.when(F.lit(value_filter), F.col("cart_value_inr"))).alias("cart_value"),
        F.sum(F.when(is_stage(PAYMENT), F.col("cart_value_inr"))).alias("paid_value"),
    )


def _fact_merge_aggs() -> list[Column]:
    return [agg_func(fact).alias(fact) for fact, agg_func in _FACT_AGGREGATORS.items()]


def _kpi_total_aggs() -> list[Column]:
    return [
        F.count_if("viewed").alias("viewed_sessions"),
        F.count_if("carted").alias("carted_sessions"),
        F.count_if("paid").alias("paid_sessions"),
        total(F.when(F.col("carted") & ~F.col("paid"), F.col("cart_value"))).alias(
            "lost_gmv_inr"
        ),
        total("paid_value").alias("completed_gmv_inr"),
    ]


def _with_rates(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    viewed, carted, paid = map(F.col, _COUNT_COLUMNS)
    return totals.select(
        *group_cols,
        *_COUNT_COLUMNS,
        divide_or_zero(paid, viewed).alias("conversion_rate"),
        divide_or_zero(carted - paid, carted).alias("cart_abandonment_rate"),
        *_AMOUNT_COLUMNS,
    )


def _aggregate_kpis(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return _with_rates(facts.groupBy(*group_cols).agg(*_kpi_total_aggs()), group_cols)


def kpis_by(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    value_filter: Column | bool = True,
) -> DataFrame:
    """Compute session counts, conversion, cart abandonment, and lost and completed GMV per slice.

    Abandonment uses carted minus paid sessions, so payments without a cart can make it negative.
    An abandoned cart's value is the maximum over its rows that match ``value_filter``.
    """
    if "event_type" in (name.lower() for name in group_cols):
        raise ValueError(
            "event_type cannot slice the measures, since each compares several types"
        )
    return _aggregate_kpis(
        aggregate_session_facts(events, group_cols, value_filter), group_cols
    )


def filtered_kpis(
    events: DataFrame,
    group_cols: Sequence[str],
    filters: Mapping[str, Sequence[object]],
) -> DataFrame:
    """Compute KPIs per slice after applying ``filters``, a mapping of column to allowed values.

    The derived columns ``event_hour``, ``event_weekday`` (``Mon`` to ``Sun``), ``event_date`` and
    ``event_month`` are also available. Each KPI selects its own event types, so a filter on
    ``event_type`` drops no rows and only restricts which ones determine an abandoned cart's value.
    """
    time_col = "event_timestamp"
    enriched = events.withColumns(
        {
            "event_hour": F.hour(time_col),
            "event_weekday": F.dayname(date_of(time_col)),
            "event_date": date_of(time_col),
            "event_month": month_of(time_col),
        }
    )
    if unknown := [
        name for name in (*group_cols, *filters) if name not in enriched.columns
    ]:
        raise ValueError(f"the events have no column {', '.join(unknown)}")
    predicates = {name: F.col(name).isin(*values) for name, values in filters.items()}
    value_filter = predicates.pop("event_type", True)
    return kpis_by(
        reduce(DataFrame.where, predicates.values(), enriched), group_cols, value_filter
    )


def dashboard_kpis(events: DataFrame) -> DataFrame:
    """Return one row with all KPIs, plus the lost GMV formatted for the dashboard."""
    return kpis_by(events).withColumn("lost_gmv_display", format_crore("lost_gmv_inr"))


def kpis_by_day(events: DataFrame) -> DataFrame:
    """Compute KPIs per ``event_date``; rows with a null timestamp are grouped under a null date."""
    return kpis_by(
        events.withColumn("event_date", date_of("event_timestamp")), ["event_date"]
    )


def kpis_by_user_attribute(
    events: DataFrame,
    users: DataFrame,
    attribute: str,
    default: str | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute KPIs grouped by an attribute from ``users`` and the event columns ``group_cols``.

    ``users`` must be unique on ``user_id`` and ``group_cols``. Unmatched users get ``default``.
    Events are aggregated to sessions before the join.
    """
    join_keys = ["user_id", *group_cols]
    enriched = lookup_join(
        aggregate_session_facts(events, join_keys),
        users.select(*join_keys, attribute),
        join_keys,
        "left",
        hot=find_hot_keys(events, join_keys),
    ).withColumn(attribute, F.coalesce(attribute, F.lit(default)))
    dimensions = [*group_cols, attribute]
    return _aggregate_kpis(
        enriched.groupBy(*dimensions, "session_id").agg(*_fact_merge_aggs()), dimensions
    )


def kpis_by_grouping_sets(
    events: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute KPIs for each named grouping set, identified by ``slice_level``.

    KPIs are not additive across slices, so each level re-aggregates the finest-grain session facts.
    """
    dimensions = list(
        dict.fromkeys(name for level in levels.values() for name in level)
    )

    def grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in level
        )

    level_name = first_match(
        (F.grouping_id() == grouping_id(level), name) for name, level in levels.items()
    )
    facts = (
        aggregate_session_facts(events, dimensions)
        .groupingSets(
            [["session_id", *level] for level in levels.values()],
            "session_id",
            *dimensions,
        )
        .agg(level_name.alias("slice_level"), *_fact_merge_aggs())
    )
    return _aggregate_kpis(facts, ["slice_level", *dimensions])


def kpis_cube(events: DataFrame) -> DataFrame:
    """Compute KPIs by month and device, with subtotals for each and a grand total."""
    levels = {
        "month_device": ["event_month", "device"],
        "month": ["event_month"],
        "device": ["device"],
        "all": [],
    }
    return kpis_by_grouping_sets(
        events.withColumn("event_month", month_of("event_timestamp")), levels
    )


def compute_rolling_kpis(events: DataFrame, days: int = 28) -> DataFrame:
    """Compute KPIs over a rolling window of ``days`` calendar days ending on each date with events.

    A session's facts change only when one of its days enters or leaves the window, so each
    session-day produces two change points instead of one row per window. The intervals between
    change points are aggregated before being exploded into dates.
    """
    day = F.col("day")
    valid_events = events.where(F.col("event_timestamp").isNotNull())
    daily_facts = aggregate_session_facts(
        valid_events.withColumn("day", F.unix_date(date_of("event_timestamp"))), ["day"]
    )
    change_points = daily_facts.select(
        "session_id",
        *_FACT_AGGREGATORS,
        explode_structs(
            [record(since=day, enters=True), record(since=day + days, enters=False)]
        ),
    )

    # A session has at most two change points per calendar day, regardless of its event count.
    session_window = Window.partitionBy("session_id").orderBy("since")
    rolling_window = session_window.rangeBetween(1 - days, Window.currentRow)
    intervals = (
        change_points.select(
            "since",
            F.lead("since").over(session_window).alias("until"),
            F.bool_or("enters")
            .over(session_window.rangeBetween(0, 0))
            .alias("has_events"),
            *(
                agg_func(F.when(F.col("enters"), F.col(fact)))
                .over(rolling_window)
                .alias(fact)
                for fact, agg_func in _FACT_AGGREGATORS.items()
            ),
        )
        .where(F.col("until") > F.col("since"))
        .where(F.col("paid").isNotNull())
        .groupBy("since", "until")
        .agg(F.bool_or("has_events").alias("has_events"), *_kpi_total_aggs())
    )
    rolling_totals = (
        intervals.withColumn("day", F.explode(F.sequence("since", F.col("until") - 1)))
        .groupBy(F.date_from_unix_date(day).alias("window_end"))
        .agg(
            F.bool_or(F.col("has_events") & (day == F.col("since"))).alias(
                "has_events"
            ),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *(total(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
    )
    return _with_rates(rolling_totals.where("has_events"), ["window_end"])
