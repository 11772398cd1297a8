"""Shared streaming utilities: the file source, late data handling and query startup."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartpath.functions.clock import DAY, HOUR, as_utc_instant, from_utc_instant
from cartpath.plans.scratch import scratch_scope
from cartpath.sources.warehouse import Warehouse

# A row is on time if its event time and the collector's ingestion time differ by at most this.
ON_TIME_TOLERANCE = 24 * HOUR

# One on-time row may be a day ahead of the collector's clock and the next a day behind it.
WATERMARK_DELAY = 2 * ON_TIME_TOLERANCE + HOUR

# Spark's watermark starts in 1970 and would drop anything older, so event times are shifted
# forward by whole days, enough to cover dates back to year 1.
_EVENT_TIME_OFFSET = 720_000 * DAY

# A row with this event type and no ID only signals that the collector's clock has advanced.
HEARTBEAT = "Collector Heartbeat"

# Defaults for stateful queries; values set on the session take precedence.
_STATE_STORE_CONFIG = {
    # Keep state on disk, so that two days of a large shop's events need not fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a session's rows before the shuffle, so that crawler traffic does not skew one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_CONFIG_LOCK = threading.Lock()


def read_feed(spark: SparkSession, landing_dir: str, schema: StructType) -> DataFrame:
    """Stream Parquet files as they arrive in a landing folder or its subfolders."""
    return spark.readStream.schema(schema).parquet(
        landing_dir, recursiveFileLookup=True
    )


def is_on_time() -> Column:
    """Return whether the event time is within a day before or after ``received_at``; never null."""
    received_at = F.col("received_at")
    return (
        F.col("event_timestamp")
        .between(received_at - ON_TIME_TOLERANCE, received_at + ON_TIME_TOLERANCE)
        .eqNullSafe(True)
    )


def is_heartbeat() -> Column:
    """Return whether the row is a heartbeat rather than an event; never null."""
    return F.col("event_type").eqNullSafe(HEARTBEAT) & F.col("event_id").isNull()


def apply_watermark(events: DataFrame, condition: Column) -> DataFrame:
    """Keep on-time rows that match ``condition`` or are heartbeats, and watermark ``event_time``.

    The watermark delay is long enough that none of these rows is dropped as late.
    """
    return (
        events.where(is_on_time() & (condition | is_heartbeat()))
        .withColumn(
            "event_time", as_utc_instant(F.col("event_timestamp") + _EVENT_TIME_OFFSET)
        )
        .withWatermark("event_time", f"{WATERMARK_DELAY // HOUR} hours")
    )


def from_event_time(column: str) -> Column:
    """Convert an ``event_time`` value, such as a window start, to an unshifted TIMESTAMP_NTZ."""
    return from_utc_instant(column) - _EVENT_TIME_OFFSET


@contextmanager
def _temporary_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a streaming query copies them at startup."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class Sink:
    """Output location and trigger for queries. By default they process available data and stop.

    ``state_partitions`` overrides the session's shuffle partitions for stateful queries, where
    even an empty partition costs a commit per batch. It cannot change after a query's first start.
    """

    warehouse: Warehouse
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})
    state_partitions: int | None = None

    def append_to(
        self, table: str, rows: DataFrame, *, stateful: bool = False
    ) -> StreamingQuery:
        """Append finalized rows to a Parquet table with exactly-once semantics."""
        path = (self.warehouse.root / table).path
        return self._start(
            table, rows.writeStream.format("parquet").option("path", path), stateful
        )

    def for_each_batch(
        self,
        name: str,
        rows: DataFrame,
        batch_fn: Callable[[Warehouse, DataFrame, int], None],
        *,
        stateful: bool = False,
    ) -> StreamingQuery:
        """Call ``batch_fn`` on each micro-batch. An interrupted batch is replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            with scratch_scope(spark):
                batch_fn(Warehouse(spark, self.warehouse.root.path), batch_df, batch_id)

        return self._start(name, rows.writeStream.foreachBatch(process_batch), stateful)

    def _state_settings(self) -> dict[str, str]:
        conf = self.warehouse.spark.conf
        settings = {
            name: conf.get(name, value) for name, value in _STATE_STORE_CONFIG.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def _start(
        self, name: str, writer: DataStreamWriter, stateful: bool
    ) -> StreamingQuery:
        checkpoint = (self.warehouse.root / "checkpoints" / name).path
        writer = writer.option("checkpointLocation", checkpoint).trigger(**self.trigger)
        settings = self._state_settings() if stateful else {}
        with _CONFIG_LOCK, _temporary_config(self.warehouse.spark, settings):
            return writer.start()


StreamJob = Callable[[DataFrame, Sink], Sequence[StreamingQuery]]


def run_until_stopped(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
