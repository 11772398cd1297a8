"""Backfill a streaming job from a stored table of deliveries."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.functions.clock import DAY, from_epoch_micros
from cartpath.plans.scratch import materialize
from cartpath.sources.arrivals import MIN_BATCHES, Arrivals
from cartpath.sources.warehouse import Warehouse
from cartpath.streaming.feed import (
    HEARTBEAT,
    ON_TIME_TOLERANCE,
    WATERMARK_DELAY,
    Sink,
    StreamJob,
    read_feed,
    run_until_stopped,
)

# A heartbeat this long after the last delivery advances the watermark past every open window.
CLOSING_DELAY = ON_TIME_TOLERANCE + WATERMARK_DELAY + DAY


def create_heartbeat(spark: SparkSession, ts: Column) -> DataFrame:
    """Create a heartbeat row indicating that a collector's clock has reached ``ts``."""
    return spark.range(1, numPartitions=1).select(
        F.lit(HEARTBEAT).alias("event_type"),
        ts.alias("event_timestamp"),
        ts.alias("received_at"),
    )


def replay(
    warehouse: Warehouse,
    deliveries: DataFrame,
    job: StreamJob,
    min_batches: int = MIN_BATCHES,
    *,
    close: bool = False,
    state_partitions: int | None = None,
) -> None:
    """Write deliveries to the landing zone in arrival order, running the job after each batch.

    Rows already in the landing zone are skipped; all others are written regardless of arrival
    time. The job always resumes from its checkpoint, so an interrupted replay is safe to rerun.
    With ``close``, a final heartbeat times out all open state, after which the stream cannot be
    resumed. For ``state_partitions`` see :class:`Sink`.
    """
    spark = warehouse.spark
    landing_dir = warehouse.root / "landing"
    landing_dir.make_folder()

    def run_job() -> None:
        sink = Sink(warehouse, state_partitions=state_partitions)
        run_until_stopped(
            job(read_feed(spark, landing_dir.path, deliveries.schema), sink)
        )

    if landing_dir.names():
        reader = spark.read.schema(deliveries.schema).option(
            "recursiveFileLookup", True
        )
        existing = reader.parquet(landing_dir.path).where(
            Arrivals.of(deliveries).covers()
        )
        deliveries = materialize(deliveries.exceptAll(existing))
    pending = Arrivals.of(deliveries, min_batches)
    num_batches = len(pending.batches())
    if not num_batches:
        if not landing_dir.names():
            # Even with empty input, the job needs one batch to create its tables.
            deliveries.write.parquet((landing_dir / "0").path)
        run_job()
        return

    batched = deliveries.withColumn("batch_no", pending.batch_no())
    if close:
        heartbeat = create_heartbeat(
            spark, from_epoch_micros(pending.last) + CLOSING_DELAY
        )
        last_batch_heartbeat = heartbeat.withColumn("batch_no", F.lit(num_batches - 1))
        batched = batched.unionByName(last_batch_heartbeat, allowMissingColumns=True)
    staging_dir = warehouse.root / "landing_drafts" / uuid.uuid4().hex
    batched.write.partitionBy("batch_no").parquet(staging_dir.path)

    for batch_no in range(num_batches):
        partition_dir = staging_dir / f"batch_no={batch_no}"
        if partition_dir.exists():
            partition_dir.publish_as(landing_dir / str(len(landing_dir.names())))
            run_job()
