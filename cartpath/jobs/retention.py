"""Data retention jobs for the event fact: session archival and customer data erasure."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartpath.functions.columns import zero_if_null
from cartpath.functions.segments import UNSCORED
from cartpath.operators.funnel import (
    funnel_counts,
    merge_stage_flags,
    session_stage_flags,
    with_conversion_pct,
)
from cartpath.operators.rfm import (
    LOOKBACK_DAYS,
    rfm_segments,
    get_snapshot_time,
    window_start,
)
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import (
    HotKeys,
    find_hot_keys,
    is_hot_key,
    join_ignoring_duplicates,
    join_preserving_duplicates,
)
from cartpath.schemas import EVENT_FACT
from cartpath.sources.warehouse import (
    CUSTOMER_TABLE,
    EVENT_FACT_TABLE,
    Warehouse,
    frees_scratch,
)

ARCHIVE_TABLE = "session_archive"


@frees_scratch
def archive_old_sessions(
    warehouse: Warehouse, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Move sessions that ended before the lookback window from the fact to ``session_archive``.

    Each session is aggregated to one row, which keeps funnel metrics exact. Scoring already
    ignores these sessions. A session with a null event timestamp stays in the fact. Returns
    :func:`funnel_by_store`.

    The archive is deduplicated and written first, so a rerun recovers from a failure between the
    two table writes.
    """

    def archive_expired(fact: DataFrame) -> DataFrame:
        is_before_window = F.col("event_timestamp") < window_start(
            get_snapshot_time(fact), lookback_days
        )
        is_old = F.bool_and(is_before_window.eqNullSafe(True)).alias("is_old")
        sessions = session_stage_flags(
            fact, more=[F.count("*").alias("event_rows"), is_old]
        )
        expired = archived = materialize(sessions.where("is_old").drop("is_old"))
        if warehouse.has(ARCHIVE_TABLE):
            archived = materialize(
                warehouse.table(ARCHIVE_TABLE).unionByName(expired).distinct()
            )
        warehouse.replace_table(ARCHIVE_TABLE, archived)

        # Wrapping the IDs in a struct makes the join null-safe.
        session_key = F.struct("session_id", "user_id").alias("_session")
        keyed_fact = fact.select("*", session_key)
        expired_keys = expired.select(session_key)
        return join_preserving_duplicates(
            keyed_fact, expired_keys, ["_session"], "left_anti"
        ).drop("_session")

    warehouse.rewrite_event_fact(archive_expired)
    return funnel_by_store(warehouse)


def funnel_by_store(warehouse: Warehouse) -> DataFrame:
    """Return event counts and funnel totals for the ``archive``, the ``live`` fact and ``both``."""
    fact = warehouse.table(EVENT_FACT_TABLE)
    archive = warehouse.table(ARCHIVE_TABLE)
    live = session_stage_flags(fact, more=[F.count("*").alias("event_rows")])
    event_rows = zero_if_null(F.sum("event_rows")).alias("event_rows")

    def summarize_store(name: str, flags: DataFrame) -> DataFrame:
        counts = funnel_counts(
            merge_stage_flags(flags, more=[event_rows]), (), event_rows
        )
        metrics = with_conversion_pct(counts)
        return metrics.select(
            F.lit(name).alias("store_name"), "event_rows", *metrics.columns[:-1]
        )

    stores = {"archive": archive, "live": live, "both": archive.unionByName(live)}
    return reduce(DataFrame.union, map(summarize_store, stores, stores.values()))


@frees_scratch
def erase_customers(
    warehouse: Warehouse, requests: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Delete the events of each ``user_id`` in ``requests`` and rescore the remaining customers.

    Anonymous events are also deleted if they share a session with a requested user. Any existing
    CSV exports of the fact and the dimension are rewritten. Returns each remaining user's event
    count, RFM score and segment. The job is idempotent, and a rerun completes an interrupted run.
    """
    warehouse.protect(requests)
    requested_users = materialize(requests.select("user_id").dropna().distinct())

    def erase_events(fact: DataFrame) -> DataFrame:
        keyed_fact = _with_erasure_key(fact)
        user_sessions = fact.select("user_id", "session_id")
        # Null fields do not affect the hash, so this sketch can be reused for the join on user_id.
        hot_keys = find_hot_keys(keyed_fact, ["_owner"])
        matched_sessions = materialize(
            join_ignoring_duplicates(
                user_sessions, requested_users, ["user_id"], hot=hot_keys
            ).distinct()
        )
        matched_users = materialize(matched_sessions.select("user_id").distinct())
        metrics.update(people=matched_users.count())
        marked = _mark_erased(
            keyed_fact,
            matched_users,
            matched_sessions.select("session_id").dropna().distinct(),
            hot_keys,
        )
        # Do not shuffle after this: Spark only avoids double-counting retries in the write tasks.
        observed = marked.observe(observation, F.count("_erased").alias("rows"))
        return observed.where(F.col("_erased").isNull()).select(*fact.columns)

    metrics: dict[str, int] = {}
    observation = Observation()
    fact = warehouse.rewrite_event_fact(erase_events)
    customers = warehouse.replace_table(
        CUSTOMER_TABLE, rfm_segments(fact, lookback_days)
    )
    for name, df in {
        EVENT_FACT_TABLE: fact[EVENT_FACT.names],
        CUSTOMER_TABLE: customers,
    }.items():
        if warehouse.has(f"exports/{name}"):
            warehouse.export_csv(name, df)
    warehouse.write_report(
        "erase_customers", people=metrics["people"], rows=observation.get["rows"]
    )
    segment = F.coalesce("Customer_Segment", F.lit(UNSCORED)).alias("Customer_Segment")
    return (
        fact.groupBy("user_id")
        .agg(F.count("*").alias("event_rows"))
        .join(customers, "user_id", "left")
        .select("user_id", "event_rows", "RFM_Score", segment)
    )


def _with_erasure_key(df: DataFrame) -> DataFrame:
    """Add the erasure key ``_owner``: the user ID, or the session ID for anonymous rows."""
    anonymous_session_id = F.when(F.col("user_id").isNull(), F.col("session_id")).alias(
        "session_id"
    )
    return df.withColumn("_owner", F.struct("user_id", anonymous_session_id))


def _mark_erased(
    keyed_fact: DataFrame, users: DataFrame, sessions: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``_erased``: true if ``_owner`` is in ``users`` or ``sessions``, otherwise null.

    Rows with a non-null, non-skewed user ID use a plain join, so one shared account does not force
    the whole fact through the skew join's duplicate counting. ``users`` and ``sessions`` must not
    contain nulls or duplicates.
    """
    is_regular_user = F.col("user_id").isNotNull() & ~is_hot_key(["_owner"], hot_keys)
    erased_flag = F.lit(True).alias("_erased")
    erasure_keys = _with_erasure_key(
        users.unionByName(sessions, allowMissingColumns=True)
    ).where(~is_regular_user)
    regular_rows = join_preserving_duplicates(
        keyed_fact.where(is_regular_user),
        users.select("user_id", erased_flag),
        ["user_id"],
        "left",
        hot=[],
    )
    skewed_or_anonymous_rows = join_preserving_duplicates(
        keyed_fact.where(~is_regular_user),
        erasure_keys.select("_owner", erased_flag),
        ["_owner"],
        "left",
        hot=hot_keys,
    )
    return regular_rows.unionByName(skewed_or_anonymous_rows)
