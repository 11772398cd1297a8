"""The output folder of a job: its tables, CSV exports, models and run reports."""

import logging
import re
import threading
from collections.abc import Callable, Sequence
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from cartpath.functions.clock import month_of
from cartpath.plans.scratch import new_scratch_path, scratch_scope
from cartpath.schemas import STORED_MONTH
from cartpath.sources.batch_table import BatchTable
from cartpath.sources.csv_files import csv_writer, read_export
from cartpath.sources.folders import Location

EVENT_FACT_TABLE = "fact_user_events"
CUSTOMER_TABLE = "dim_customer_rfm"

# Matches data files, partition folders, and marker or checksum files.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=|[_.]")

_VIEWS_LOCK = threading.Lock()

log = logging.getLogger(__name__)


def run_sql_with_temp_views(
    spark: SparkSession, text: str, **tables: DataFrame
) -> DataFrame:
    """Run Spark SQL with ``tables`` registered as temporary views for this statement only."""
    with _VIEWS_LOCK:
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            return spark.sql(text)
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Delete a job's intermediate results when it ends; its result must read from its warehouse."""

    @wraps(job)
    def wrapper(warehouse: "Warehouse", *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope(warehouse.spark):
            return job(warehouse, *args, **kwargs)

    return wrapper


class Warehouse:
    """Named outputs under a root folder, which must be accessible to every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Location(spark, folder)
        self._inputs: list[DataFrame] = []

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in the shared scratch folder that lasts until Spark exits."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def protect(self, *inputs: DataFrame | str | None) -> None:
        """Register input DataFrames or paths so that no output containing them is overwritten."""
        tables = (
            self.spark.read.text(source) if isinstance(source, str) else source
            for source in inputs
        )
        self._inputs += [df for df in tables if df is not None]

    def replace_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table with ``df`` and read it back.

        An existing table is modified only after a complete standby copy of the new data is written,
        which :meth:`table` serves in the meantime. A failure at any point leaves a readable table.
        """
        # Rebalance to write few files per partition and split large partitions across tasks.
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        self._replaceable(name, df)
        self._finish_replacing(name)
        return self._replace(name, rebalanced_df, partition_by)

    def replace_event_fact(self, events: DataFrame) -> DataFrame:
        """Overwrite the event fact table, partitioned by month, without a shuffle.

        See :meth:`event_fact`.
        """
        self._replaceable(EVENT_FACT_TABLE, events)
        self._finish_replacing(EVENT_FACT_TABLE)
        return self._replace_by_month(events)

    def rewrite_event_fact(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the event fact table and overwrite it with the result."""
        target = self.root / EVENT_FACT_TABLE
        self._expect_earlier_output(target)
        self._finish_replacing(EVENT_FACT_TABLE)
        existing_df = self.spark.read.parquet(target.path).drop(STORED_MONTH)
        return self._replace_by_month(transform(existing_df))

    def table(self, name: str) -> DataFrame:
        """Read a table, whether it is fully refreshed or incrementally updated."""
        return self._stored(name).drop(STORED_MONTH)

    def event_fact(self) -> DataFrame:
        """Read the event fact table with any partition column, so scoring can prune old months."""
        return self._stored(EVENT_FACT_TABLE)

    def has(self, name: str) -> bool:
        """Return whether an output with this name exists."""
        return (self.root / name).exists() or self._standby(name).is_complete()

    def batch_table(
        self,
        name: str,
        partition_expr: Column | None = None,
        indexed: Sequence[str] = (),
    ) -> BatchTable:
        """Return a table that is updated incrementally in batches."""
        if (self.root / name).is_complete():
            raise ValueError(
                f"{name} belongs to a job that replaces it whole; use another folder"
            )
        return BatchTable(self.root / name, partition_expr, indexed)

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the CSV export at ``exports/<name>`` and read it back.

        As with tables, an existing export is modified only after a complete standby copy is
        written. After a failure at any point, :meth:`export_folder` points to a complete export.
        """
        export = f"exports/{name}"
        path = self._replaceable(export, df)
        standby = self._standby(export)
        if (self.root / export).is_complete():
            standby.claim()
            targets = [standby.path, path]
        else:
            # A standby copy from a failed run must not retain stale rows, such as erased users.
            targets = [path, standby.path] if standby.exists() else [path]
        for target in targets:
            csv_writer(df).mode("overwrite").save(target)
        standby.remove_if_own()
        return read_export(self.spark, path, df.schema)

    def export_folder(self, name: str) -> str:
        """Return the path of the named export if it is complete, else of its standby copy."""
        for folder in (self.root / "exports" / name, self._standby(f"exports/{name}")):
            if folder.is_complete():
                return folder.path
        raise FileNotFoundError(f"{self.root.path} has no whole export {name}")

    def sql(self, text: str) -> DataFrame:
        """Run Spark SQL against this warehouse's event fact and customer dimension tables."""
        table_names = [
            name for name in (EVENT_FACT_TABLE, CUSTOMER_TABLE) if name in text.lower()
        ]
        return run_sql_with_temp_views(
            self.spark, text, **{name: self.table(name) for name in table_names}
        )

    def write_report(self, job: str, **metrics: Any) -> None:
        """Log a run's metrics and write them to ``reports/<job>.json``."""
        log.info("%s: %s", job, metrics)
        (self.root / "reports" / f"{job}.json").write_json(metrics)

    def report(self, job: str) -> dict[str, Any]:
        """Return the metrics of the job's latest run."""
        return (self.root / "reports" / f"{job}.json").read_json()

    def _stored(self, name: str) -> DataFrame:
        if not self.has(name):
            raise FileNotFoundError(f"{self.root.path} has no table {name}")
        incremental = BatchTable(self.root / name)
        standby = self._standby(name)
        if incremental.batches():
            return incremental.read()
        current = standby if standby.is_complete() else self.root / name
        return self.spark.read.parquet(current.path)

    def _standby(self, name: str) -> Location:
        return self.root / "standby" / name

    def _replace_by_month(self, events: DataFrame) -> DataFrame:
        events_with_month = events.withColumn(STORED_MONTH, month_of("event_timestamp"))
        return self._replace(EVENT_FACT_TABLE, events_with_month, [STORED_MONTH])

    def _replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        standby = self._standby(name)
        if self.has(name):
            standby.claim()
            df = self._write(df, standby, partition_by)
        written_df = self._write(df, self.root / name, partition_by)
        standby.remove_if_own()
        return written_df

    def _finish_replacing(self, name: str) -> None:
        """Recover the table from a failed run's complete standby copy before that is reused."""
        if self._standby(name).is_complete():
            df = self._stored(name)
            self._write(
                df, self.root / name, [c for c in df.columns if c == STORED_MONTH]
            )

    def _write(
        self, df: DataFrame, target: Location, partition_by: Sequence[str]
    ) -> DataFrame:
        # A cluster that defaults to dynamic overwrites would keep partitions of the old table.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(target.path)
        if partition_by and not any("=" in name for name in target.names()):
            # An empty partitioned write produces no data files, so add one to record the schema.
            df.limit(0).write.mode("append").parquet(target.path)
        return (
            self.spark.read.schema(df.schema).parquet(target.path).select(*df.columns)
        )

    def _replaceable(self, name: str, df: DataFrame) -> str:
        """Return an output's path after validating that it contains only previous output."""
        target = self.root / name
        if target.exists() and any(map(target.holds_files_of, (*self._inputs, df))):
            raise ValueError(
                f"{target.path} holds input of this job and is not replaced"
            )
        self._expect_earlier_output(target)
        return target.path

    @staticmethod
    def _expect_earlier_output(target: Location) -> None:
        if not all(map(_SPARK_OUTPUT_PATTERN.match, target.names())):
            raise ValueError(f"{target.path} is no earlier output and is not replaced")
