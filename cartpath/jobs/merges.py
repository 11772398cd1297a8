"""Incrementally update warehouse tables from batches of new rows, without a full rebuild."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from cartpath.functions.clock import date_of, month_of
from cartpath.functions.columns import first_match
from cartpath.functions.money import total
from cartpath.operators.kpis import kpis_by_day
from cartpath.operators.orders import map_orders_to_customers
from cartpath.operators.quality import latest_deliveries
from cartpath.operators.segment_changes import (
    apply_dimension_diff,
    build_change_feed,
    diff_dimension,
)
from cartpath.plans.scratch import materialize, new_scratch_path
from cartpath.plans.sizing import task_count_for_table
from cartpath.plans.skew import null_safe_join
from cartpath.schemas import EVENT_DELIVERIES
from cartpath.sources.arrivals import MIN_BATCHES, Arrivals, get_unprocessed_rows
from cartpath.sources.batch_table import BatchId, BatchTable
from cartpath.sources.warehouse import (
    CUSTOMER_TABLE,
    EVENT_FACT_TABLE,
    Warehouse,
    frees_scratch,
)

# Maps a time column to a partition value. The granularity determines how much a merge rewrites:
# use month_of for backfills and date_of for frequent small batches.
Period = Callable[[str], Column]


@frees_scratch
def upsert_event_fact(
    warehouse: Warehouse,
    deliveries: DataFrame,
    min_batches: int = MIN_BATCHES,
    period: Period = month_of,
) -> DataFrame:
    """Upsert deliveries into the event fact table, keeping the latest per event ID.

    The upsert is idempotent and accepts deliveries in any order. Batch IDs are derived from a
    content checksum, so batches that were already committed are skipped.
    """
    fact = warehouse.batch_table(EVENT_FACT_TABLE, period("received_at"), ["event_id"])
    deliveries = deliveries.select(*EVENT_DELIVERIES.names)
    arrivals = Arrivals.of(deliveries, min_batches)
    for in_batch, (checksum, ids) in zip(
        arrivals.batches(), _index_batches(deliveries, arrivals)
    ):
        df = deliveries.where(in_batch)
        fact.merge(
            "{}_{}".format(*checksum),
            df,
            ["event_id"],
            latest_deliveries,
            replacing=ids,
        )
    return fact.read(EVENT_DELIVERIES)


def _index_batches(
    deliveries: DataFrame, arrivals: Arrivals
) -> list[tuple[Row, DataFrame]]:
    """Compute each batch's checksum (row count and hash sum) and event IDs in a single pass.

    A merge reads its IDs twice to find the partitions to rewrite. The IDs are partitioned by
    batch, so those reads do not scan the other batches.
    """
    batch_ids = range(len(arrivals.batches()))
    batch_col = F.col("batch")
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    df = deliveries.select(
        "event_id", arrivals.batch_no().alias("batch"), row_hash.alias("hash")
    )

    def build_checksum(batch_id: int) -> Column:
        hashes = F.when(batch_col == batch_id, F.col("hash"))
        return F.struct(F.count(hashes), F.sum(hashes.cast("decimal(28)"))).alias(
            str(batch_id)
        )

    if len(batch_ids) < 2:
        return [(df.agg(build_checksum(i)).first()[0], deliveries) for i in batch_ids]
    spark = deliveries.sparkSession
    observation = Observation()
    ids_df = df.observe(observation, *map(build_checksum, batch_ids)).drop("hash")
    path = new_scratch_path(spark, "ids")
    ids_df.write.partitionBy("batch").parquet(path)
    partitioned_df = spark.read.schema(ids_df.schema).parquet(path)
    checksums = observation.get
    return [
        (checksums[str(i)], partitioned_df.where(batch_col == i)) for i in batch_ids
    ]


def _payment_aggregates() -> list[Column]:
    return [
        F.sum("payment_rows").alias("payment_rows"),
        total("transaction_amount_brl").alias("transaction_amount_brl"),
        F.max("last_received_at").alias("last_received_at"),
    ]


def _aggregate_orders(orders: DataFrame) -> DataFrame:
    order_aggs = [F.min(name).alias(name) for name in ("user_id", "order_timestamp")]
    return orders.groupBy("order_id").agg(*order_aggs, *_payment_aggregates())


def _to_payment_totals(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.lit(1).alias("payment_rows"),
        F.col("payment_value").alias("transaction_amount_brl"),
        F.col("received_at").alias("last_received_at"),
    )


@frees_scratch
def merge_payments(
    warehouse: Warehouse,
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    min_batches: int = MIN_BATCHES,
    period: Period = month_of,
) -> DataFrame:
    """Add unprocessed payments to the totals in ``prepared_orders``, and return the table.

    ``payments`` may be an increment, however late, or the full table; ``payment_ledger`` tracks
    ingested rows. Each ledger batch is aggregated into ``payment_intake``. Totals that match an
    order and customer are merged; unmatched totals are retried with the next batch.
    """
    table = warehouse.batch_table(
        "prepared_orders", period("order_timestamp"), ["order_id"]
    )
    ledger = warehouse.batch_table("payment_ledger", indexed=["received_at"])
    staging = warehouse.batch_table("payment_intake")
    lookup_df = materialize(map_orders_to_customers(orders, customers)).withColumn(
        "owned", F.lit(True)
    )

    def aggregate_by_order(*dfs: DataFrame) -> DataFrame:
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        return lookup_df.join(
            df.groupBy("order_id").agg(*_payment_aggregates()), "order_id", "right"
        )

    template_df = aggregate_by_order(_to_payment_totals(payments))

    def apply_latest_batch() -> None:
        """Apply the latest ledger batch to the staging and target tables, unless already there."""
        for batch in ledger.batches()[-1:]:
            unmatched_df = staging.read(template_df.schema).where(
                F.col("owned").isNull()
            )
            batch_df = ledger.read().where(F.col("batch") == int(batch))
            staging.replace(
                batch, aggregate_by_order(unmatched_df, _to_payment_totals(batch_df))
            )
            matched_df = staging.read().where("owned").drop("owned")
            table.merge(batch, matched_df, ["order_id"], _aggregate_orders)

    apply_latest_batch()
    new_df = get_unprocessed_rows(ledger, payments)
    next_batch = len(ledger.batches())
    for batch, in_batch in enumerate(
        Arrivals.of(new_df, min_batches).batches(), next_batch
    ):
        ledger.append(batch, new_df.where(in_batch).withColumn("batch", F.lit(batch)))
        apply_latest_batch()
    return table.read(template_df.drop("owned").schema)


@frees_scratch
def refresh_daily_kpis(
    warehouse: Warehouse, deliveries: DataFrame, period: Period = month_of
) -> DataFrame:
    """Recompute ``daily_kpis`` for dates affected by unprocessed deliveries.

    ``deliveries`` may be an increment, however late, or the full log. ``daily_kpis_ledger`` stores
    them partitioned by event time, with null timestamps kept separately, and only the affected
    partitions are reread. In the returned table, ``refresh_action`` shows what the last refresh
    with new rows did to each date: ``added``, ``replaced`` or ``kept``.
    """
    table = warehouse.batch_table("daily_kpis", month_of("event_date"), ["event_date"])
    ledger = warehouse.batch_table(
        "daily_kpis_ledger", period("event_date"), ["event_date", "received_at"]
    )
    _refresh_latest_batch_metrics(ledger, table)
    new_df = get_unprocessed_rows(ledger, deliveries)
    batch = len(ledger.batches())
    if not batch or not new_df.isEmpty():
        ledger_cols = {"event_date": date_of("event_timestamp"), "batch": F.lit(batch)}
        ledger.append(
            batch, _repartition_by_date_range(new_df.withColumns(ledger_cols))
        )
        _refresh_latest_batch_metrics(ledger, table)

    latest_id = int(table.batches()[-1])
    action = first_match(
        [
            (F.col("added_in") == latest_id, "added"),
            (F.col("refreshed_in") == latest_id, "replaced"),
        ],
        "kept",
    )
    return (
        table.read()
        .withColumn("refresh_action", action)
        .drop("added_in", "refreshed_in")
    )


def _repartition_by_date_range(df: DataFrame) -> DataFrame:
    """Range-partition deliveries by date to bound the rows each write task must sort.

    The input partition ID breaks ties between rows with the same event date and ``received_at``.
    """
    tagged_df = df.withColumn("_reader", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        task_count_for_table(df), "event_date", "received_at", "_reader"
    )
    return partitioned_df.drop("_reader")


def _refresh_latest_batch_metrics(ledger: BatchTable, table: BatchTable) -> None:
    """Recompute KPIs for the dates in the latest ledger batch, unless it was already applied."""
    batch = len(ledger.batches()) - 1
    if batch < 0 or table.has(batch):
        return
    batch_df = ledger.read().where(F.col("batch") == batch)
    dates_df = materialize(batch_df.select("event_date").distinct())
    # Both broadcast DataFrames are small: one row per date.
    affected_df = null_safe_join(
        ledger.read(near=dates_df), F.broadcast(dates_df), ["event_date"], "left_semi"
    )
    recomputed_df = kpis_by_day(affected_df).withColumn("refreshed_in", F.lit(batch))
    existing_df = table.read(recomputed_df.withColumn("added_in", F.lit(batch)).schema)
    existing_dates_df = F.broadcast(existing_df.select("event_date", "added_in"))
    changes_df = null_safe_join(
        recomputed_df, existing_dates_df, ["event_date"], "left"
    )
    table.merge(
        batch, materialize(changes_df.fillna({"added_in": batch})), ["event_date"]
    )


@frees_scratch
def merge_customer_dimension(
    warehouse: Warehouse, scored: DataFrame, batch: BatchId
) -> DataFrame:
    """Sync the customer dimension with new scores, and return this batch's changes.

    The change feed ``dim_customer_rfm_changes`` is written first, while the old dimension is still
    available to diff. Recency changes daily for every customer, so the merge rewrites all files.
    """
    dimension = warehouse.batch_table(CUSTOMER_TABLE)
    change_feed = warehouse.batch_table(f"{CUSTOMER_TABLE}_changes")
    if not dimension.has(batch):
        existing_df = dimension.read(scored.schema)
        diff_df = materialize(diff_dimension(existing_df, scored))
        change_feed.append(
            batch, build_change_feed(diff_df).withColumn("batch", F.lit(str(batch)))
        )
        dimension.replace(batch, apply_dimension_diff(existing_df, diff_df))
    return change_feed.read().where(F.col("batch") == str(batch)).drop("batch")
