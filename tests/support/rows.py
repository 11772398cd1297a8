"""Helpers for building synthetic test events."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.functions.stages import STAGES
from cartpath.schemas import EVENT_DELIVERIES

START = datetime(2024, 1, 1, 10)
STAGE_BY_CODE = dict(zip("VCKP", STAGES))

_event_id_counter = count()


def at(**offset: float) -> datetime:
    """Return :data:`START` plus the given offset."""
    return START + timedelta(**offset)


def make_event(
    session: str | None,
    stage_code: str,
    event_time: datetime | None = START,
    value: int | str | None = 0,
    user: str | None = "u",
    event_id: str | None = None,
    received: datetime | None = None,
) -> tuple:
    """Build an event delivery row, received at the event time by default.

    Stage codes are V (view), C (cart), K (checkout) and P (payment).
    """
    return (
        event_id or f"e{next(_event_id_counter):06d}",
        user,
        session,
        event_time,
        STAGE_BY_CODE.get(stage_code, stage_code),
        None if value is None else Decimal(value),
        "app",
        received or event_time or START,
    )


def make_session_events(
    session: str,
    user: str,
    stage_codes: str,
    values: int | list[int],
    start: datetime = START,
) -> list[tuple]:
    """Build a session's events, spaced one minute apart."""
    values = values if isinstance(values, list) else [values] * len(stage_codes)
    return [
        make_event(session, stage_code, start + timedelta(minutes=step), value, user)
        for step, (stage_code, value) in enumerate(
            zip(stage_codes, values, strict=True)
        )
    ]


def create_events_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from event delivery rows."""
    return spark.createDataFrame(rows, EVENT_DELIVERIES)


def create_edge_case_sessions(spark: SparkSession) -> DataFrame:
    """Create one session per day, each a different edge case small enough to verify by hand."""
    sessions = [
        ("straight", "u1", "VCKP", 100),
        ("loop", "u1", "VCVKP", 200),
        ("view only", "u2", "V", 0),
        ("shrinking cart", "u2", "VCC", [0, 80, 50]),
        ("two checkouts", "u3", "VCKK", 300),
        ("bare payment", "u4", "P", 40),
        ("bare cart", "u5", "C", 25),
        ("two payments", "u5", "VPP", 60),
    ]
    rows = [
        row
        for day, session in enumerate(sessions)
        for row in make_session_events(*session, at(days=day))
    ]
    return create_events_df(spark, rows)


def generate_event_log(spark: SparkSession, num_rows: int, crowd: int = 0) -> DataFrame:
    """Generate one event per minute in ``VCKP`` sessions.

    The first ``crowd`` events share one session and user to simulate a hot key.
    """
    row_id = F.col("id")
    session_key = F.when(row_id < crowd, -1).otherwise(F.floor(row_id / len(STAGES)))
    event_time = (
        F.lit(str(START)).cast("timestamp_ntz") + F.lit(timedelta(minutes=1)) * row_id
    )
    stage = F.get(F.lit(list(STAGES)), (row_id % len(STAGES)).cast("int"))
    columns = [
        row_id,
        session_key,
        session_key,
        event_time,
        stage,
        F.lit(1),
        F.lit("app"),
        event_time,
    ]
    column_fields = zip(columns, EVENT_DELIVERIES, strict=True)
    return spark.range(num_rows).select(
        *(col.cast(field.dataType).alias(field.name) for col, field in column_fields)
    )


def make_out_of_order_batches(deliveries: DataFrame) -> list[DataFrame]:
    """Split all deliveries into batches, newest first.

    Rows with equal timestamps can land in different batches, and one batch is replayed.
    """
    is_recent = F.year("received_at") >= 2024
    has_even_hash = F.hash("*") % 2 == 0
    return [
        deliveries.where(predicate)
        for predicate in (
            is_recent & has_even_hash,
            ~is_recent,
            is_recent & ~has_even_hash,
            ~is_recent,
        )
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
